"""Payment predictors and ratio distributions against in-memory computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from buildrisk.operators import burn_models as BM
from buildrisk.operators import curve_fits as CF
from buildrisk.plans import burn as jobs


@pytest.fixture(scope="module")
def mixture(spark, sf001):
    return jobs.burn_mixture_fit(spark, sf001).toPandas()


def test_weights_sum_to_one(mixture):
    w = mixture.drop_duplicates(["regime", "component"]).groupby("regime").weight.sum()
    assert np.allclose(w, 1.0)


def test_aic_ranks_are_ordered(mixture):
    fitted = mixture.dropna(subset=["distribution"])
    for _, g in fitted.groupby(["regime", "component"]):
        g = g.sort_values("aic_rank")
        assert list(g.aic_rank) == list(range(1, len(g) + 1))
        assert np.all(np.diff(g.aic) >= 0)


def test_monthly_rate_model_matches_pandas(spark, sf001):
    rows = jobs._ratio_rows(spark, sf001)
    test = rows.where(F.col("split") == "test").select("this_burn", "monthly_rate").toPandas()
    got = {r.model: r for r in BM.burn_ratio_models(rows).collect()}
    err = test.this_burn - test.monthly_rate
    assert abs(got["monthly_rate"].mae - err.abs().mean()) < 1e-6
    assert abs(got["monthly_rate"].bias - err.mean()) < 1e-6
    assert abs(got["monthly_rate"].median_ae - err.abs().median()) < 1e-6
    assert got["interval_allocation"].rows == len(test)


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0.05,), (0.051,), (0.95,), (1.0,)], "v double")
    got = [r.b for r in df.select(BM.bucket("v", BM.SEQ_CUTS).alias("b")).collect()]
    assert got == [0, 1, 10, 11]


def test_laws_are_fitted_with_few_candidates_on_all_values(spark, monkeypatch):
    tried, losses = [], CF._losses_fn
    monkeypatch.setattr(CF, "_losses_fn", lambda fams, cands, *rest: tried.append(len(cands["g"])) or losses(fams, cands, *rest))
    x = 2.0 * np.random.default_rng(5).weibull(1.5, 3000)
    got = {r[1]: r for r in BM.ratio_distribution_fits(
        spark.createDataFrame([("g", float(v)) for v in x], "group_name string, x double"))}
    assert got["weibull"][4] >= BM.weibull_logpdf(x, np.array([[1.5, 2.0]])).sum()
    assert got["weibull"][3] == pytest.approx([1.5, 2.0], rel=0.05) and sum(tried) < 100


def test_quantiles_of_the_best_law(spark):
    rng = np.random.default_rng(1)
    rows = [("varied", float(v)) for v in rng.lognormal(0.5, 0.8, 4000)] + [("equal", 2.0)] * 60 + [("few", 1.0), ("few", 3.0)]
    got = BM.best_fit_quantiles(spark.createDataFrame(rows, "group_name string, x double")).orderBy("probability").collect()
    assert len(got) == 9 and {(r.group_name, r.positives) for r in got} == {("varied", 4000)}
    assert got[4].empirical == pytest.approx(np.median([v for g, v in rows if g == "varied"]))
    assert all(0.85 < r.fitted_to_empirical < 1.15 for r in got)


def test_quantiles_of_each_law_are_found_together():
    for law, params in {"burr12": [1.5, 2.0, 3.0], "fisk": [2.0, .5], "lognormal": [.8, 2.0], "weibull": [.7, 4.0],
                        "gamma": [.6, 2.0]}.items():
        found = BM._ppf(law, BM.QUANTILE_PROBS, params, .1, 1.0)
        assert BM._cdf(law, found, params) == pytest.approx(BM.QUANTILE_PROBS, abs=1e-12)
