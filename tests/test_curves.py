"""Spend-curve models against in-memory numpy/pandas versions of the same computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from buildrisk.operators import curve_fits as CF
from buildrisk.operators import curves as CV
from buildrisk.plans import curves as jobs


@pytest.fixture(scope="module")
def pts(spark, sf001):
    return jobs.points(spark, sf001)


@pytest.fixture(scope="module")
def train_pd(pts):
    return pts.where(F.col("train_split") == "train").select("x", "y", "item_modeled_days") \
        .toPandas()


def test_isotonic_pools_violators():
    assert CV.isotonic_fit([(0, 0.0, 1), (.1, .6, 1), (.2, .4, 3), (1, 1.0, 1)]) == \
        pytest.approx([0.0, .45, .45, 1.0])


def test_beta_fit_recovers_square_curve(spark):
    x = np.linspace(0.005, 1, 300)
    df = spark.createDataFrame([("g", float(a), float(a * a)) for a in x],
                               "group_name string, x double, y double")
    fit = CF.fit_family(CF.collapse_points(df), CF.BETA)["g"]
    assert fit[0] == pytest.approx([2.0, 1.0], rel=1e-3)
    assert fit[1] < 1e-9


def test_fit_evaluates_few_candidates_on_all_points(spark, monkeypatch):
    tried = []
    losses = CF._losses_fn
    monkeypatch.setattr(CF, "_losses_fn", lambda fams, cands, *rest: tried.append(len(cands["g"])) or losses(fams, cands, *rest))
    x = np.random.default_rng(3).uniform(0.001, 0.999, 3000)
    y = np.clip(x ** 0.7 + np.sin(40 * x) / 10, 0, 1)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)], "group_name string, x double, y double")
    _, mse, _ = CF.fit_family(CF.collapse_points(df), CF.BETA)["g"]
    assert mse <= CF.fit_local(x, y, CF.BETA, rounds=14, steps=17)[1] + 1e-10
    assert sum(tried) < 30


def test_points_are_read_once_for_the_sums_and_once_for_the_loss(spark, monkeypatch):
    tried, losses = [], CF._losses_fn
    monkeypatch.setattr(CF, "_losses_fn", lambda fams, cands, *rest: tried.append(len(cands["g"])) or losses(fams, cands, *rest))
    x = np.random.default_rng(4).beta(0.8, 1.2, 2000)
    df = spark.createDataFrame([("g", float(a), float(a ** 0.6)) for a in x], "group_name string, x double, y double")
    fit = CF.fit_family(CF.point_statistics(df), CF.POWER)["g"]
    assert fit[0] == pytest.approx([0.6], rel=1e-6) and fit[1] < 1e-12 and tried == [1]


def test_empirical_and_isotonic_knots_match_pandas(spark, sf001, train_pd):
    b = np.minimum(np.floor(train_pd.x * 20), 19).astype(int)
    med = train_pd.groupby(b).y.median()
    knots = [(0.0, 0.0)] + [((k + .5) / 20, v) for k, v in med.items()] + [(1.0, 1.0)]
    want = np.maximum.accumulate(np.clip([y for _, y in knots], 0, 1))
    got = jobs.empirical_curve(spark, sf001).orderBy("knot").toPandas()
    assert np.allclose(got.x, [x for x, _ in knots]) and np.allclose(got.y, want)
    iso = jobs.isotonic_curve(spark, sf001).orderBy("knot").toPandas()
    fitted = np.array(iso.fitted_y)
    assert np.all(np.diff(fitted) >= -1e-12)
    assert list(iso.weight[1:-1]) == list(train_pd.groupby(b).size())


def test_polynomial_matches_numpy_lstsq(spark, sf001, train_pd):
    x, y = train_pd.x.to_numpy(), np.clip(train_pd.y.to_numpy(), 0, 1)
    got = {r.degree: r for r in jobs.anchored_polynomial_fit(spark, sf001).collect()}
    for d in (3, 4):
        A = np.stack([x * (1 - x) * x ** k for k in range(d - 1)], axis=1)
        b = np.linalg.lstsq(A, y - x, rcond=None)[0]
        assert np.allclose(got[d].coefficients, b, rtol=1e-6, atol=1e-9)
        rmse = np.sqrt(np.mean((y - CV.polynomial_numpy(b, x)) ** 2))
        assert abs(got[d].train_rmse - rmse) < 1e-9
    assert sum(r.chosen for r in got.values()) == 1


def test_beta_curve_fit_is_near_optimal(spark, sf001, train_pd):
    got = {r.group_name: r for r in jobs.beta_curve_fit(spark, sf001).collect()}
    x = np.clip(train_pd.x.to_numpy(), 1e-9, 1 - 1e-9)
    y = np.clip(train_pd.y.to_numpy(), 0, 1)
    _, best = CF.fit_local(x, y, CF.BETA, rounds=14, steps=17)
    assert got["global"].mse <= best + 1e-6
    assert got["global"].points == len(x)


def test_growth_fits_are_near_optimal(spark, sf001, train_pd):
    got = {r.family: r for r in jobs.growth_curve_fit(spark, sf001).collect()}
    x, y = train_pd.x.to_numpy(), np.clip(train_pd.y.to_numpy(), 0, 1)
    for fam in (CF.LOGISTIC, CF.GOMPERTZ, CF.POWER):
        _, best = CF.fit_local(x, y, fam, rounds=14, steps=17)
        assert got[fam.name].mse <= best + 1e-6, fam.name


def test_leaderboard_matches_pandas(spark, sf001, pts):
    emp = jobs.empirical_curve(spark, sf001).orderBy("knot").toPandas()
    test = pts.where(F.col("train_split") == "test").select("x", "y").toPandas()
    y = np.clip(test.y, 0, 1)
    pred = np.clip(np.interp(test.x, emp.x, emp.y), 0, 1)
    got = {r.model: r for r in jobs.curve_model_leaderboard(spark, sf001).collect()}
    ae = np.abs(pred - y)
    assert abs(got["empirical"].mae - ae.mean()) < 1e-9
    assert abs(got["empirical"].p90_ae - np.quantile(ae, .9)) < 1e-9
    lin = np.abs(np.clip(test.x, 0, 1) - y).mean()
    assert abs(got["linear"].mae - lin) < 1e-9
    assert abs(got["empirical"].gain - (1 - ae.mean() / lin)) < 1e-9


def test_percentile_bands_match_pandas(spark, sf001, pts):
    p = pts.select("x", "y").toPandas()
    p["bin"] = np.minimum(np.floor(p.x * 10), 9).astype(int)
    got = {r.bin: r for r in jobs.elapsed_percentile_bands(spark, sf001).collect()}
    for b, g in p.groupby("bin"):
        assert got[b].points == len(g)
        assert abs(got[b].q25 - g.y.quantile(.25)) < 1e-9
        assert abs(got[b].std_y - g.y.std(ddof=0)) < 1e-9
        if len(g) >= 3 and g.y.std() > 0:
            assert abs(got[b].skew_y - g.y.skew()) < 1e-6


def test_tenant_export_rows_add_up(spark, sf001):
    rows = {r.slug: r.rows for r in jobs.tenant_curve_export(spark, sf001).collect()}
    assert sum(v for k, v in rows.items() if k != "all") == rows["all"]
    assert all(k == jobs.slug(k) for k in rows)
    assert jobs.slug("  Acme -- Öst Works_ ") == "acme_st_works"


def test_threshold_counts_of_four_points(spark):
    rows = [("m", 0.3, "fast"), ("m", 0.12, "normal"), ("m", 0.02, "fast"), ("m", -0.5, "slow")]
    got = {(r.signal, r.threshold): r for r in
           jobs.threshold_counts(spark.createDataFrame(rows, "model string, residual double, label string")).collect()}
    assert len(got) == 14
    assert got["fast", 0.1][3:] == (2, 1, 1, 1, 1, 0.5, 0.5, 0.5)
    assert got["slow", 0.4][3:] == (1, 1, 0, 0, 3, 1.0, 1.0, 0.0)
    assert got["fast", 0.4][3:] == (0, 0, 0, 2, 2, 0.0, 0.0, 0.0)


def test_threshold_sweep_counts_the_same_points_for_every_model(spark, sf001, pts):
    rows = jobs.proxy_threshold_sweep(spark, sf001).collect()
    tested = pts.where("train_split = 'test'")
    linear = tested.where(F.least(F.greatest("y", F.lit(0.0)), F.lit(1.0)) - F.col("x") >= 0.25).count()
    assert len(rows) == 5 * 2 * 7 and {r.tp + r.fp + r.fn + r.tn for r in rows} == {tested.count()}
    assert len({(r.signal, r.tp + r.fn) for r in rows}) == 2
    assert [r.flagged for r in rows if (r.model, r.signal, r.threshold) == ("linear", "fast", 0.25)] == [linear]


def test_bands_with_few_points_take_the_global_curve(spark):
    x = np.linspace(0.01, 0.99, 60)
    rows = [("train", float(v), float(v * v), 20) for v in x] + [("train", 0.5, 0.25, 2), ("test", 0.5, 0.9, 2)]
    fits = {r.group_name: r for r in jobs.banded_beta_fits(
        spark.createDataFrame(rows, "train_split string, x double, y double, n int"), jobs.count_band("n")).collect()}
    assert {k: (r.points, r.fallback) for k, r in fits.items()} == {
        "global": (61, False), "gt_12": (60, False), "le_3": (1, True)}
    assert (fits["le_3"].alpha, fits["le_3"].beta) == pytest.approx((2, 1), rel=1e-3)


def test_many_beta_curves_are_as_good_as_the_grid_search():
    rng = np.random.RandomState(5)
    series = []
    for n in rng.randint(4, 30, 40):
        x = np.clip(np.sort(rng.rand(n)), 1e-9, 1 - 1e-9)
        y = np.cumsum(rng.exponential(size=n) ** 3)
        series.append((x, y / y[-1]))
    series.append((np.array([.2, .4, .6, .8]), np.array([0.0, 0.0, 1.0, 1.0])))  # a step, which has no best curve
    series.append((np.array([.25, .5, .75, 1 - 1e-9]), np.array([.25, .5, .75, 1]) ** 2))
    sizes = np.array([len(x) for x, _ in series])
    params, mse, fitted = CF.fit_beta_curves(*(np.concatenate(v) for v in zip(*series)), sizes)
    grid = np.array([CF.fit_local(x, y, CF.BETA)[1] for x, y in series])
    assert (mse <= grid + 1e-9).all()
    assert params[-1] == pytest.approx([2.0, 1.0], abs=1e-4) and fitted[-4:] == pytest.approx(series[-1][1], abs=1e-6)
