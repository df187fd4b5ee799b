"""Expected spend curves: distributions of curve points, binned medians and fitted models.

Inputs are cumulative spend curve points (x = elapsed share, y = cumulative
spend share).  Point-level work (binning, quantiles, residuals, errors) runs
as DataFrame aggregations; fitted curves are parameter-sized (at most 22
knots or a few coefficients) and are turned back into column expressions, so
scoring millions of points needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions import stats as S

SERIES = ["tenant", "item_id"]
POINT_KEY = ["tenant", "item_id", "cluster_seq"]
DURATION_BANDS = ((180, "le_180"), (365, "le_365"), (730, "le_730"))
OVER_BAND = "gt_730"


def clip(c: Column | str, lo: float, hi: float) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def curve_xy(curve: DataFrame) -> DataFrame:
    """Points with non-null y as (key, train_split, x, y, item_modeled_days, cluster_count); y is raw."""
    return curve.where(F.col("cumulative_burn_pct").isNotNull()).select(
        *POINT_KEY, "train_split", F.col("elapsed_pct").alias("x"),
        F.col("cumulative_burn_pct").alias("y"), "item_modeled_days", "cluster_count")


def elapsed_bin(x: Column | str, bins: int) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.least(F.floor(c * bins), F.lit(bins - 1)).cast("int")


def duration_band(days: Column | str) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    out = F.lit(OVER_BAND)
    for limit, name in reversed(DURATION_BANDS):
        out = F.when(d <= limit, F.lit(name)).otherwise(out)
    return out


BAND_PROBS = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)
BAND_NAMES = ("q05", "q10", "q25", "q50", "q75", "q90", "q95")


def elapsed_percentile_bands(pts: DataFrame, bins: int = 10) -> DataFrame:
    """Per elapsed bin: count, mean, linear quantiles, IQR, mean x, population std, skew."""
    b = pts.withColumn("bin", elapsed_bin("x", bins))
    mom = b.groupBy("bin").agg(
        F.count(F.lit(1)).alias("points"), F.avg("y").alias("mean_y"),
        F.avg("x").alias("mean_x"), F.stddev_pop("y").alias("std_y"),
        F.skewness("y").alias("_skew"))
    n = F.col("points")
    skew = F.when((n >= 3) & (F.col("std_y") > 0),
                  F.col("_skew") * F.sqrt(n * (n - 1)) / (n - 2))
    q = S.group_quantiles(b, ["bin"], "y", BAND_PROBS, BAND_NAMES).drop("n")
    return mom.join(q, "bin").select(
        "bin", F.col("points").cast("long"), "mean_y", *BAND_NAMES,
        (F.col("q75") - F.col("q25")).alias("iqr"), "mean_x", "std_y", skew.alias("skew_y"))


def stratified_median_curves(pts: DataFrame, min_points: int = 20) -> DataFrame:
    """Median y per elapsed decile within item-duration strata of >= ``min_points`` points."""
    s = pts.select(duration_band("item_modeled_days").alias("stratum"),
                   elapsed_bin("x", 10).alias("decile"), "y")
    big = s.groupBy("stratum").count().where(F.col("count") >= min_points).select("stratum")
    s = s.join(big, "stratum", "left_semi")
    q = S.group_quantiles(s, ["stratum", "decile"], "y", [0.5], ["median_y"])
    return q.select("stratum", "decile", F.col("n").cast("long").alias("points"), "median_y")


def approximate_elapsed_bands(pts: DataFrame, bins: int = 10,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of y per elapsed bin (rank error about 1/accuracy)."""
    b = pts.withColumn("bin", elapsed_bin("x", bins))
    q = F.percentile_approx("y", [0.25, 0.5, 0.75], accuracy)
    return b.groupBy("bin").agg(F.count(F.lit(1)).alias("points"), q.alias("_q")).select(
        "bin", F.col("points").cast("long"), F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def bin_medians(train: DataFrame, bins: int = 20) -> DataFrame:
    """(bin, x = bin centre, median raw y, points) of the training points."""
    b = train.withColumn("bin", elapsed_bin("x", bins))
    q = S.group_quantiles(b, ["bin"], "y", [0.5], ["y"])
    return q.select("bin", ((F.col("bin") + 0.5) / bins).alias("x"), "y",
                    F.col("n").cast("long").alias("weight"))


def anchored_medians(train: DataFrame, bins: int = 20) -> list[tuple[float, float, int]]:
    """(x, median y, weight) knots: (0, 0), bin medians in x order, (1, 1); anchors weigh 1.

    At most bins + 2 rows, so the knot list is parameter-sized.
    """
    rows = sorted((r.x, float(r.y), int(r.weight))
                  for r in bin_medians(train, bins).collect())
    return [(0.0, 0.0, 1)] + rows + [(1.0, 1.0, 1)]


def empirical_knots(knots: Sequence[tuple[float, float, int]]) -> list[tuple[float, float]]:
    """Clip knot y to [0, 1] then take the running maximum along x."""
    out, top = [], -np.inf
    for x, y, _ in knots:
        top = max(top, min(max(y, 0.0), 1.0))
        out.append((x, top))
    return out


def isotonic_fit(knots: Sequence[tuple[float, float, int]]) -> list[float]:
    """Weighted least-squares non-decreasing fit (pool adjacent violators)."""
    blocks: list[list[float]] = []  # [weighted sum, weight, size]
    for _, y, w in knots:
        blocks.append([y * w, float(w), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, wt, k = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += wt
            blocks[-1][2] += k
    fitted = []
    for s, wt, k in blocks:
        fitted += [s / wt] * k
    return fitted


def piecewise_linear(knots: Sequence[tuple[float, float]], x: Column | str) -> Column:
    """Linear interpolation through sorted (x, y) knots as one column expression;
    constant beyond the end knots."""
    c = F.col(x) if isinstance(x, str) else x
    pts = sorted(knots)
    expr = F.lit(pts[-1][1])
    for (x0, y0), (x1, y1) in reversed(list(zip(pts[:-1], pts[1:]))):
        seg = F.lit(y0) if x1 == x0 else F.lit(y0) + (c - F.lit(x0)) * ((y1 - y0) / (x1 - x0))
        expr = F.when(c <= F.lit(x1), seg).otherwise(expr)
    return F.when(c <= F.lit(pts[0][0]), F.lit(pts[0][1])).otherwise(expr)


# ---- anchored polynomial curves ---------------------------------------------------------

def _poly_basis(x: Column, degree: int) -> list[Column]:
    return [x * (1 - x) * F.pow(x, k) for k in range(degree - 1)]


def polynomial_fit(train: DataFrame, degree: int) -> np.ndarray:
    """Coefficients b of y = x + sum_k b_k x(1-x)x^k by least squares (one aggregation)."""
    x, y = F.col("x"), clip("y", 0.0, 1.0)
    basis = _poly_basis(x, degree)
    m = len(basis)
    aggs = [F.sum(basis[i] * basis[j]).alias(f"g{i}_{j}") for i in range(m) for j in range(m)]
    aggs += [F.sum(basis[i] * (y - x)).alias(f"r{i}") for i in range(m)]
    r = train.agg(*aggs).first()
    gram = np.array([[r[f"g{i}_{j}"] or 0.0 for j in range(m)] for i in range(m)], float)
    rhs = np.array([r[f"r{i}"] or 0.0 for i in range(m)], float)
    return np.linalg.lstsq(gram, rhs, rcond=None)[0]


def polynomial_numpy(coef: Sequence[float], x: np.ndarray) -> np.ndarray:
    return x + sum(b * x * (1 - x) * x ** k for k, b in enumerate(coef))


def polynomial_expr(coef: Sequence[float], x: Column | str) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    out = c
    for k, b in enumerate(coef):
        out = out + F.lit(float(b)) * c * (1 - c) * F.pow(c, k)
    return out


def polynomial_shape(coef: Sequence[float], grid: int = 501) -> tuple[float, int]:
    """(share of grid predictions outside [0, 1], steps falling by more than 1e-6)."""
    g = np.linspace(0.0, 1.0, grid)
    p = polynomial_numpy(coef, g)
    clip_share = float(np.mean((p < 0) | (p > 1)))
    drops = int(np.sum(np.diff(p) < -1e-6))
    return clip_share, drops


def anchored_polynomial_fits(train: DataFrame, degrees: Sequence[int] = (3, 4)) -> list[dict]:
    """Per degree: coefficients, training RMSE, clip share, drops and the chosen flag."""
    fits = []
    for d in degrees:
        coef = polynomial_fit(train, d)
        err = (clip("y", 0.0, 1.0) - polynomial_expr(coef, "x"))
        rmse = train.agg(F.sqrt(F.avg(err * err)).alias("r")).first().r
        clip_share, drops = polynomial_shape(coef)
        fits.append({"degree": d, "coefficients": [float(b) for b in coef],
                     "train_rmse": float(rmse) if rmse is not None else None,
                     "clip_share": clip_share, "drops": drops})
    good = [f for f in fits if f["drops"] == 0 and f["clip_share"] <= 0.01] or fits
    best = min(good, key=lambda f: (f["train_rmse"] if f["train_rmse"] is not None
                                    else np.inf, f["degree"]))
    for f in fits:
        f["chosen"] = f is best
    return fits


# ---- error summaries --------------------------------------------------------------------

def error_summary(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: points, MAE, RMSE, median and p90 absolute error, bias (prediction - actual)."""
    by = list(by)
    e = scored.withColumn("_err", F.col("prediction") - F.col("actual")) \
        .withColumn("_ae", F.abs("_err"))
    agg = e.groupBy(*by).agg(F.count(F.lit(1)).alias("points"), F.avg("_ae").alias("mae"),
                             F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
                             F.avg("_err").alias("bias"))
    q = S.group_quantiles(e, by, "_ae", [0.5, 0.9], ["median_ae", "p90_ae"]).drop("n")
    return agg.join(q, by, "left")


def rank_models(summary: DataFrame) -> DataFrame:
    """Rank models by MAE ascending (ties by name) with gain over the linear model.

    One row per model, so the ordering window is result-sized.
    """
    lin = summary.where(F.col("model") == "linear").select("mae").first()
    lin_mae = lin.mae if lin is not None else None
    s = summary.withColumn("_lin", F.lit(lin_mae).cast("double"))
    gain = F.when(F.col("_lin") > 0, 1 - F.col("mae") / F.col("_lin"))
    rank = F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), "model"))
    return s.select("model", rank.cast("int").alias("rank"), F.col("points").cast("long"),
                    "mae", "rmse", "median_ae", "p90_ae", "bias", gain.alias("gain"))
