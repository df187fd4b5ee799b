"""Payment predictors and payment-ratio distributions of item burn series.

``burn_ratio_models`` scores eight ways to predict one payment from the
item's monthly burn rate: the rate itself, the rate scaled by global or
banded median ratios learnt on training items, and the interval allocation
(rate x gap since the previous payment) with a sequence-band correction.
Factor tables are a few dozen cells, computed with distributed exact medians
and applied through small broadcast joins.

``ratio_distribution_fits`` fits zero-location Burr XII, Fisk (log-logistic),
lognormal, Weibull and gamma laws to positive ratios and to negative
magnitudes by maximum likelihood, ranks them by AIC and reports KS distance
and log-quantile error.  Lognormal is closed-form; the others use the
distributed likelihood grid of ``curve_fits`` over (x, count) statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildrisk.functions import stats as S
from buildrisk.functions.special import lgamma, gammainc, normal_cdf
from buildrisk.operators import curve_fits as CF
from buildrisk.operators.burn import train_split_of
from buildrisk.sources.workspace import saved

SEQ_CUTS = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95)
SIZE_CUTS = (8, 12, 20, 40, 80)
MIN_CELL_ROWS = 30


def bucket(c: Column | str, cuts: Sequence[float]) -> Column:
    """Index of the first cut with value <= cut, else len(cuts)."""
    v = F.col(c) if isinstance(c, str) else c
    out = F.lit(len(cuts))
    for i in range(len(cuts) - 1, -1, -1):
        out = F.when(v <= F.lit(cuts[i]), F.lit(i)).otherwise(out)
    return out


def ratio_rows(exposure: DataFrame) -> DataFrame:
    """Burn rows with monthly rate, pay groups, bands, split and both ratios."""
    rate = F.col("monthly_rate")
    return exposure.select(
        "tenant", "item_id", "this_burn", "monthly_rate", "baseline",
        train_split_of("item_id").alias("split"),
        bucket("seq_fraction", SEQ_CUTS).alias("seq_band"),
        bucket("time_fraction", SEQ_CUTS).alias("time_band"),
        bucket("pay_groups", SIZE_CUTS).alias("size_band"),
        F.when(rate != 0, F.col("this_burn") / rate).alias("ratio"),
        F.when(F.abs("baseline") > 1e-9, F.col("this_burn") / F.col("baseline"))
        .alias("interval_ratio"))


def _medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    return S.group_quantiles(df.where(F.col(value).isNotNull()), keys, value, [0.5],
                              [name])


MODELS = ("monthly_rate", "global_median_ratio", "global_mean_ratio", "sequence_band_ratio",
          "calendar_band_ratio", "sequence_size_ratio", "interval_allocation",
          "interval_sequence_factor")


def burn_ratio_models(rows: DataFrame) -> DataFrame:
    """Test-item errors of the eight payment predictors learnt on training items.

    Errors are actual - prediction.  Columns: model, rows, bias, mae, rmse,
    median_ae, mean_ae_over_rate, median_ae_over_rate, mape_nonzero.
    """
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    g = train.where(F.col("ratio").isNotNull()).withColumn("_g", F.lit(0))
    glob = S.group_quantiles(g, ["_g"], "ratio", [0.5], ["med"]).first()
    med = glob.med if glob is not None else None
    mean = train.agg(F.avg("ratio").alias("m")).first().m
    # Factor tables: at most 12 sequence or time bands x 6 size bands.
    seq = _medians(train, ["seq_band"], "ratio", "seq_factor").drop("n")
    tim = _medians(train, ["time_band"], "ratio", "time_factor").drop("n")
    combo = _medians(train, ["seq_band", "size_band"], "ratio", "combo_factor") \
        .where(F.col("n") >= MIN_CELL_ROWS).drop("n")
    inter = _medians(train, ["seq_band"], "interval_ratio", "interval_factor") \
        .where(F.col("n") >= MIN_CELL_ROWS).drop("n")
    t = (test.join(F.broadcast(seq), "seq_band", "left")
         .join(F.broadcast(tim), "time_band", "left")
         .join(F.broadcast(combo), ["seq_band", "size_band"], "left")
         .join(F.broadcast(inter), "seq_band", "left"))
    rate, lit_med = F.col("monthly_rate"), F.lit(med).cast("double")
    seq_f = F.coalesce("seq_factor", lit_med)
    preds = {
        "monthly_rate": rate,
        "global_median_ratio": rate * lit_med,
        "global_mean_ratio": rate * F.lit(mean).cast("double"),
        "sequence_band_ratio": rate * seq_f,
        "calendar_band_ratio": rate * F.coalesce("time_factor", lit_med),
        "sequence_size_ratio": rate * F.coalesce("combo_factor", seq_f),
        "interval_allocation": F.col("baseline"),
        "interval_sequence_factor": F.col("baseline") * F.coalesce("interval_factor",
                                                                    F.lit(1.0)),
    }
    long = t.select("this_burn", "monthly_rate", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), preds[m].alias("prediction")) for m in MODELS])))
    e = long.select("model", "monthly_rate", "this_burn",
                    (F.col("this_burn") - F.col("prediction")).alias("err"))
    e = e.withColumn("ae", F.abs("err")).withColumn(
        "ae_rate", F.try_divide(F.col("ae"), F.col("monthly_rate")))
    agg = e.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("err").alias("bias"), F.avg("ae").alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("ae_rate").alias("mean_ae_over_rate"),
        F.avg(F.when(F.abs("this_burn") > 1e-9, F.col("ae") / F.abs("this_burn")))
        .alias("mape_nonzero"))
    q = S.group_quantiles(e, ["model"], "ae", [0.5], ["median_ae"]).drop("n") \
        .join(S.group_quantiles(e.where(F.col("ae_rate").isNotNull()), ["model"], "ae_rate",
                                 [0.5], ["median_ae_over_rate"]).drop("n"), "model", "left")
    return agg.join(q, "model", "left").select(
        "model", F.col("rows").cast("long"), "bias", "mae", "rmse", "median_ae",
        "mean_ae_over_rate", "median_ae_over_rate", "mape_nonzero")


# ---- ratio distributions ----------------------------------------------------------------

def _log1p_pow(z: np.ndarray) -> np.ndarray:
    """log(1 + exp(z)) without overflow."""
    return np.logaddexp(0.0, z)


def burr12_logpdf(x, p):
    c, d, s = p[None, :, 0], p[None, :, 1], p[None, :, 2]
    z = c * np.log(x[:, None] / s)
    return np.log(c) + np.log(d) - np.log(s) + (c - 1) / c * z - (d + 1) * _log1p_pow(z)


def fisk_logpdf(x, p):
    c, s = p[None, :, 0], p[None, :, 1]
    z = c * np.log(x[:, None] / s)
    return np.log(c) - np.log(s) + (c - 1) / c * z - 2 * _log1p_pow(z)


def weibull_logpdf(x, p):
    c, s = p[None, :, 0], p[None, :, 1]
    lz = np.log(x[:, None] / s)
    with np.errstate(over="ignore"):
        return np.log(c) - np.log(s) + (c - 1) * lz - np.exp(c * lz)


def gamma_logpdf(x, p):
    a, s = p[None, :, 0], p[None, :, 1]
    lx = np.log(x[:, None])
    return (a - 1) * lx - x[:, None] / s - a * np.log(s) - lgamma(a)


def _cdf(name: str, x: np.ndarray, p: Sequence[float]) -> np.ndarray:
    x = np.asarray(x, float)
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        if name == "burr12":
            c, d, s = p
            return -np.expm1(-d * _log1p_pow(c * np.log(x / s)))
        if name == "fisk":
            c, s = p
            return 1.0 / (1.0 + np.exp(-c * np.log(x / s)))
        if name == "lognormal":
            sig, s = p
            return normal_cdf(np.log(x / s) / sig)
        if name == "weibull":
            c, s = p
            return -np.expm1(-np.exp(c * np.log(x / s)))
        if name == "gamma":
            a, s = p
            return gammainc(a, x / s)
    raise ValueError(name)


def _ppf(name: str, q: Sequence[float], p: Sequence[float], lo: float, hi: float) -> np.ndarray:
    """Quantiles by bisection on the log scale, all at once (parameter-sized, on the driver)."""
    q = np.asarray(q, float)
    a, b = np.full(len(q), math.log(lo)), np.full(len(q), math.log(hi))
    while (far := (_cdf(name, np.exp(a), p) > q) & (a > -700)).any():
        a[far] -= 10
    while (far := (_cdf(name, np.exp(b), p) < q) & (b < 700)).any():
        b[far] += 10
    while True:
        m = (a + b) / 2
        if ((m == a) | (m == b)).all():  # no number lies between them
            return np.exp(m)
        low = _cdf(name, np.exp(m), p) < q
        a, b = np.where(low, m, a), np.where(low, b, m)


PARAMS = {"burr12": 3, "fisk": 2, "lognormal": 2, "weibull": 2, "gamma": 2}
LOGPDF = {"burr12": burr12_logpdf, "fisk": fisk_logpdf, "weibull": weibull_logpdf,
          "gamma": gamma_logpdf}
QUANTILE_PROBS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def _family(name: str, log_scale: float) -> CF.Family:
    k = PARAMS[name]
    lower = (1e-2,) * (k - 1) + (math.exp(log_scale - 7),)
    upper = (1e2,) * (k - 1) + (math.exp(log_scale + 7),)
    return CF.Family(name, LOGPDF[name], lower, upper, (True,) * k, bounded=False)


def _ks(stats: DataFrame, fits: dict[tuple[str, str], list[float]]) -> dict:
    """Max |ECDF - CDF| per (group, distribution), over distinct values, distributed."""
    cum = S.ordered_cumulative(stats, ["group_name"], "x", "cnt")
    n = stats.groupBy("group_name").agg(F.sum("cnt").alias("_n"))
    rows = cum.join(n, "group_name")

    def run(batches):
        for b in batches:
            out = []
            for (g, dist), p in fits.items():
                part = b[b["group_name"] == g]
                if part.empty:
                    continue
                f = _cdf(dist, part["x"].to_numpy(float), p)
                before = part["cum_before"].to_numpy(float) / part["_n"].to_numpy(float)
                after = (part["cum_before"].to_numpy(float) + part["cnt"].to_numpy(float)) \
                    / part["_n"].to_numpy(float)
                d = np.nanmax(np.maximum(np.abs(f - before), np.abs(f - after)))
                out.append((g, dist, float(d)))
            if out:
                yield pd.DataFrame(out, columns=["group_name", "distribution", "ks"])

    res = rows.mapInPandas(run, "group_name string, distribution string, ks double") \
        .groupBy("group_name", "distribution").agg(F.max("ks").alias("ks"))
    # One row per (group, distribution).
    return {(r.group_name, r.distribution): r.ks for r in res.collect()}


def ratio_distribution_fits(values: DataFrame, min_points: int = 50) -> list[tuple]:
    """Fit the five laws to each group's positive values (``group_name``, ``x``).

    Groups with at most ``min_points`` values are skipped.  Returns rows of
    (group_name, distribution, points, params, log_likelihood, aic, ks,
    log_quantile_rmse, aic_rank).
    """
    stats = values.where(F.col("x") > 0).groupBy("group_name", "x").agg(
        F.count(F.lit(1)).alias("cnt"))
    stats = saved(stats)
    logs = stats.groupBy("group_name").agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("cnt") * F.log("x")) / F.sum("cnt")).alias("ml"),
        (F.sum(F.col("cnt") * F.log("x") * F.log("x")) / F.sum("cnt")).alias("mll"))
    # One row per group.
    info = {r.group_name: r for r in logs.collect() if r.n > min_points}
    if not info:
        return []
    groups = sorted(info)
    fits: dict[tuple[str, str], list[float]] = {}
    ll: dict[tuple[str, str], float] = {}
    for g in groups:
        r = info[g]
        sig = math.sqrt(max(r.mll - r.ml * r.ml, 1e-300))
        fits[(g, "lognormal")] = [sig, math.exp(r.ml)]
        # Lognormal log-likelihood from the sufficient statistics.
        ll[(g, "lognormal")] = -r.n * (r.ml + math.log(sig) + 0.5 * math.log(2 * math.pi) + 0.5)

    cells = saved(CF.cell_sums(stats, kind="nll"))

    def fit(dist: str) -> dict[str, tuple[np.ndarray, float, int]]:
        fams = {g: _family(dist, info[g].ml) for g in groups}
        return CF.fit_family(stats, fams[groups[0]], groups=groups, kind="nll", families=fams, cells=cells,
                             steps=9 if PARAMS[dist] == 3 else 13,
                             rounds=12 if PARAMS[dist] == 3 else 10)

    # The search has one task per group, so the laws are fitted side by side.
    with ThreadPool(len(LOGPDF)) as pool:
        results = pool.map(inheritable_thread_target(values.sparkSession)(fit), LOGPDF)
    for dist, res in zip(LOGPDF, results):
        for g, (p, mean_nll, n) in res.items():
            fits[(g, dist)] = [float(v) for v in p]
            ll[(g, dist)] = -mean_nll * n
    ks = _ks(stats, fits)
    qs = S.linear_quantiles_from_counts(stats, ["group_name"], "x", QUANTILE_PROBS,
                                        [f"q{i}" for i in range(len(QUANTILE_PROBS))])
    emp = {r.group_name: [r[f"q{i}"] for i in range(len(QUANTILE_PROBS))] for r in qs.collect()}
    out = []
    for g in groups:
        rows = []
        for dist in PARAMS:
            if (g, dist) not in fits:
                continue
            p = fits[(g, dist)]
            k = PARAMS[dist]
            aic = 2 * k - 2 * ll[(g, dist)]
            e = emp[g]
            lo, hi = max(min(e) / 10, 1e-300), max(e) * 10
            fq = _ppf(dist, QUANTILE_PROBS, p, lo, hi)
            lq = math.sqrt(np.mean([(math.log(a) - math.log(b)) ** 2 for a, b in zip(fq, e)]))
            rows.append([g, dist, int(info[g].n), p, ll[(g, dist)], aic, ks.get((g, dist)), lq])
        rows.sort(key=lambda r: (r[5], r[1]))
        out += [tuple(r + [i + 1]) for i, r in enumerate(rows)]
    return out


def best_fit_quantiles(values: DataFrame, min_points: int = 50) -> DataFrame:
    """Quantiles of each group's positive values (``group_name``, ``x``) and of the law that fits them best.

    Groups with at most ``min_points`` values, or with equal ones only, are left out.
    """
    spark = values.sparkSession
    positive = saved(values.where(F.col("x") > 0))
    varied = positive.groupBy("group_name").agg(F.min("x").alias("low"), F.max("x").alias("high")).where("low < high")
    chosen = positive.join(varied.select("group_name"), "group_name", "left_semi")
    best = {r[0]: r for r in ratio_distribution_fits(chosen, min_points) if r[-1] == 1}
    names = [f"q{i}" for i in range(len(QUANTILE_PROBS))]
    rows = []
    for r in S.group_quantiles(chosen, ["group_name"], "x", QUANTILE_PROBS, names).collect():  # one row per group
        if r.group_name in best:
            _, law, count, params = best[r.group_name][:4]
            quantiles = _ppf(law, QUANTILE_PROBS, params, r.q0 / 10, r[names[-1]] * 10).tolist()
            for p, name, fitted in zip(QUANTILE_PROBS, names, quantiles):
                rows.append((r.group_name, p, "burr_xii" if law == "burr12" else law, count, r[name], fitted,
                             fitted / r[name]))
    return spark.createDataFrame(rows, "group_name string, probability double, distribution string, positives bigint, "
                                       "empirical double, fitted double, fitted_to_empirical double")
