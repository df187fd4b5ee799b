"""Reference statistics, frozen histogram bins and population stability of features.

Features arrive in long form (key, feature, x) with only finite values kept.
Reference bins per feature come from distributed exact deciles of the
reference population; assigning values to bins is a lookup in a small
per-feature edge array (at most 11 edges per feature), broadcast to the
values, so no per-feature group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildrisk.functions import stats as S

PROFILE_PROBS = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
PROFILE_NAMES = ("q01", "q05", "q25", "q50", "q75", "q95", "q99")
INF = float("inf")


def reference_profile(long: DataFrame, features: DataFrame, rows: int) -> DataFrame:
    """Per feature over ``rows`` reference projects: counts, moments, quantiles, fences.

    ``long`` holds finite values only; ``features`` lists every feature name.
    """
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("_sd"),
        F.avg((F.col("x") == 0).cast("double")).alias("zero_share"))
    q = S.linear_quantiles(long, ["feature"], "x", PROFILE_PROBS, PROFILE_NAMES).drop("n")
    out = features.join(agg, "feature", "left").join(q, "feature", "left") \
        .fillna(0, subset=["n"])
    iqr = F.col("q75") - F.col("q25")
    miss = (1 - F.col("n") / F.lit(rows)) if rows else F.lit(None).cast("double")
    return out.select(
        "feature", F.col("n").cast("long"), miss.alias("missing_rate"), "min", "max", "mean",
        F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(F.col("_sd")).alias("stddev"),
        "zero_share", *PROFILE_NAMES, (F.col("q25") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q75") + 1.5 * iqr).alias("upper_fence"))


def reference_edges(long: DataFrame, features: DataFrame, bins: int = 10) -> DataFrame:
    """(feature, edges array) of frozen bins from reference values.

    Deciles (linear) with duplicates removed and outer edges opened to -inf and
    +inf; a constant v gets [v - max(.01|v|, 1e-6), v + same); no values gets [0, 1].
    """
    probs = [i / bins for i in range(bins + 1)]
    names = [f"e{i}" for i in range(bins + 1)]
    q = S.linear_quantiles(long, ["feature"], "x", probs, names).drop("n")
    j = features.join(q, "feature", "left")
    raw = F.array_distinct(F.array(*[F.col(n) for n in names]))
    k = F.size(raw)
    opened = F.concat(F.array(F.lit(-INF)), F.slice(raw, 2, k - 2), F.array(F.lit(INF)))
    v = F.col("e0")
    half = F.greatest(F.abs(v) * 0.01, F.lit(1e-6))
    edges = (F.when(v.isNull(), F.array(F.lit(0.0), F.lit(1.0)))
             .when(k == 1, F.array(v - half, v + half))
             .otherwise(opened))
    return j.select("feature", edges.alias("edges"))


def bin_index(x: Column, edges: Column) -> Column:
    """0-based left-closed bin of x among sorted ``edges``; null outside [first, last)."""
    inside = (x >= edges[0]) & (x < F.element_at(edges, -1))
    below = F.size(F.filter(edges, lambda e: e <= x)) - 1
    return F.when(inside, below)


def histogram(long: DataFrame, edges: DataFrame) -> DataFrame:
    """(feature, bin, lo, hi, count) for every bin of every feature, empty bins kept."""
    e = F.broadcast(edges)
    counted = long.join(e, "feature").select(
        "feature", bin_index(F.col("x"), F.col("edges")).alias("bin")) \
        .where(F.col("bin").isNotNull()).groupBy("feature", "bin").count()
    allbins = edges.select("feature", F.posexplode(F.slice("edges", 1, F.size("edges") - 1))
                           .alias("bin", "lo"), "edges") \
        .select("feature", "bin", "lo", F.element_at("edges", F.col("bin") + 2).alias("hi"))
    return allbins.join(counted, ["feature", "bin"], "left").fillna(0, subset=["count"]) \
        .select("feature", F.col("bin").cast("int"), "lo", "hi", F.col("count").cast("long"))


def population_stability(ref_long: DataFrame, cur_long: DataFrame, edges: DataFrame,
                         cur_rows: int, eps: float = 1e-6) -> DataFrame:
    """PSI per feature on frozen bins, with the current missing rate.

    share = (count + eps) / (total + eps x bins), total = non-missing values.
    """
    ref = histogram(ref_long, edges).withColumnRenamed("count", "ref")
    cur = histogram(cur_long, edges).select("feature", "bin", F.col("count").alias("cur"))
    tot_r = ref_long.groupBy("feature").agg(F.count(F.lit(1)).alias("_tr"))
    tot_c = cur_long.groupBy("feature").agg(F.count(F.lit(1)).alias("_tc"))
    nb = edges.select("feature", (F.size("edges") - 1).alias("bins"))
    j = (ref.join(cur, ["feature", "bin"]).join(nb, "feature")
         .join(tot_r, "feature", "left").join(tot_c, "feature", "left")
         .fillna(0, subset=["_tr", "_tc"]))
    rs = (F.col("ref") + eps) / (F.col("_tr") + eps * F.col("bins"))
    cs = (F.col("cur") + eps) / (F.col("_tc") + eps * F.col("bins"))
    j = j.withColumn("_t", (cs - rs) * F.log(cs / rs))
    miss = (1 - F.col("_tc") / F.lit(cur_rows)) if cur_rows else F.lit(None).cast("double")
    return j.groupBy("feature", "bins", "_tc").agg(F.sum("_t").alias("psi")).select(
        "feature", F.col("bins").cast("int"), "psi", miss.alias("current_missing_rate"))
