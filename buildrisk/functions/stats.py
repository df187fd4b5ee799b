"""Distributed order statistics: cumulative counts, ranks and exact quantiles.

A window partitioned only by a low-cardinality group (a band, a feature, a
class) runs each group in one task.  These helpers instead collapse ties,
cut the (group, value) order into slices at sampled bounds, total each slice,
and add per-slice offsets, so the work spreads over many tasks whatever the
group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SLICES = 64


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_SLICES))
    return max(1, int(conf))


MAX_SLICES = 256
SAMPLE_PER_SLICE = 20


def _ge(cols: Sequence[Column], values: Sequence, types: Sequence) -> Column:
    """Lexicographic (cols) >= (values), nulls ordered first as in Spark's sort."""
    out = None
    for c, v, t in reversed(list(zip(cols, values, types))):
        lit = F.lit(v).cast(t)
        if v is None:
            gt, eq = c.isNotNull(), c.isNull()
        else:
            gt, eq = c.isNotNull() & (c > lit), c.isNotNull() & (c == lit)
        out = (gt | eq) if out is None else (gt | (eq & out))
    return out


def _sort_key(row):
    return tuple((v is not None, v if not isinstance(v, tuple) else _sort_key(v))
                 for v in row)


def slice_column(df: DataFrame, cols: Sequence[str], slices: int) -> Column:
    """A deterministic slice number, non-decreasing in the (cols) order.

    Bounds come from a sample by hash and are fixed into the plan as literals, so
    every re-read of ``df`` puts each row in the same slice.
    """
    slices = min(slices, MAX_SLICES)
    if slices <= 1:
        return F.lit(0)
    # The rows with the smallest hashes: a fixed number, found in one pass.
    low = df.select(*cols, F.xxhash64(*cols).alias("_hash")).orderBy("_hash").limit(SAMPLE_PER_SLICE * slices)
    sample = sorted({tuple(r)[:-1] for r in low.collect()}, key=_sort_key)
    if len(sample) <= SAMPLE_PER_SLICE:
        return F.lit(0)
    step = len(sample) / slices
    bounds = sorted({sample[int(i * step)] for i in range(1, slices)
                     if int(i * step) < len(sample)}, key=_sort_key)
    fields, types = [], []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, T.StructType):
            fields += [F.col(c).getField(f.name) for f in t.fields]
            types += [f.dataType for f in t.fields]
        else:
            fields.append(F.col(c))
            types.append(t)

    def flat(b):
        out = []
        for v, c in zip(b, cols):
            if isinstance(df.schema[c].dataType, T.StructType):
                out += list(v) if v is not None else [None] * len(df.schema[c].dataType.fields)
            else:
                out.append(v)
        return out

    flat_bounds = [flat(b) for b in bounds]

    def tree(lo: int, hi: int) -> Column:
        # Slices lo..hi; bound i separates slice i from slice i + 1.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_ge(fields, flat_bounds[mid], types), tree(mid + 1, hi)) \
            .otherwise(tree(lo, mid))

    return tree(0, len(flat_bounds))


def ordered_cumulative(df: DataFrame, keys: Sequence[str], order: str, weight: str,
                       slices: int | None = None, how: str = "sum") -> DataFrame:
    """Add ``cum_before``: total (``how='sum'``) or maximum (``how='max'``) of ``weight``
    over rows of the same key ordered strictly before.

    ``df`` should hold one row per (keys, order) value (ties collapsed, with
    their count in ``weight``).  Rows are cut into slices of the (keys, order)
    order by sampled bounds; each slice totals its groups, offsets come from the
    earlier slices of the same group, and a running total inside each slice
    completes the value.  A group larger than a slice is spread over several
    tasks, and the slice of a row never depends on how often ``df`` is re-read.
    Sums start at 0; a maximum with nothing before is null.
    """
    keys = list(keys)
    agg = F.sum if how == "sum" else F.max
    n = _slices(df, slices)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    sliced = df.withColumn("_slice", slice_column(df, [*keys, order], n))
    totals = sliced.groupBy("_slice", *keys).agg(agg(weight).alias("_slice_w"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    # Only a key that began in an earlier slice has an offset, which is one key per slice at most.
    offsets = totals.select("_slice", *keys, agg("_slice_w").over(before).alias("_offset")) \
        .where(F.col("_offset").isNotNull())
    joined = sliced.join(F.broadcast(offsets), ["_slice", *keys], "left")
    inside = Window.partitionBy("_slice", *keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    if how == "sum":
        cum = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(agg(weight).over(inside),
                                                                  F.lit(0))
    else:
        cum = F.greatest(F.col("_offset"), agg(weight).over(inside))
    return joined.withColumn("cum_before", cum).drop("_slice", "_offset")


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per (keys, value) with its multiplicity ``cnt`` (nulls dropped)."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("cnt")))


def average_ranks(df: DataFrame, keys: Sequence[str], value: str,
                  slices: int | None = None) -> DataFrame:
    """Per (keys, value): 1-based average rank of ``value`` within its key (ties share)."""
    vc = value_counts(df, keys, value)
    cum = ordered_cumulative(vc, keys, value, "cnt", slices)
    return cum.select(*keys, value, "cnt",
                      (F.col("cum_before") + (F.col("cnt") + 1) / 2.0).alias("avg_rank"))


def linear_quantile_cols(x: str | Column, probs: Sequence[float], names: Sequence[str],
                         prefix: str = "_lq") -> tuple[list[Column], list[Column]]:
    """Aggregate + projection pair for exact linear quantiles of one column.

    Returns (aggregates, projections): use the aggregates in ``agg`` and the
    projections in a following ``select`` to unpack the array.
    """
    c = F.col(x) if isinstance(x, str) else x
    agg = [F.percentile(c, list(probs)).alias(prefix)]
    proj = [F.col(prefix)[i].alias(nm) for i, nm in enumerate(names)]
    return agg, proj


def sample_skewness(x: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population ``skewness``."""
    return F.when((n >= 3), F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def linear_quantiles_from_counts(vc: DataFrame, keys: Sequence[str], value: str,
                                 probs: Sequence[float], names: Sequence[str],
                                 slices: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles per key from value counts ``cnt``.

    At 0-based position h = (n - 1) p the quantile is
    ``x[floor(h)] + (h - floor(h)) (x[ceil(h)] - x[floor(h)])`` of the sorted
    values, found from the distributed cumulative counts (no group is sorted
    in one task).  Returns one row per key with ``n`` and one column per name.
    """
    keys = list(keys)
    if not keys:
        vc = vc.withColumn("_all", F.lit(0))
        return linear_quantiles_from_counts(vc, ["_all"], value, probs, names, slices) \
            .drop("_all")
    cum = ordered_cumulative(vc, keys, value, "cnt", slices)
    n = vc.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    j = cum.join(n, keys)
    def at(k: Column) -> Column:
        return (F.col("cum_before") <= k) & (k < F.col("cum_before") + F.col("cnt"))

    aggs, projs = [], []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [F.max(F.when(at(lo), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at(hi), F.col(value))).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_f")]
        projs.append((F.col(f"_{name}_lo") + F.col(f"_{name}_f")
                      * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name))
    out = j.groupBy(*keys, "n").agg(*aggs)
    return out.select(*keys, "n", *projs)


def linear_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], slices: int | None = None) -> DataFrame:
    """Exact linear quantiles of non-null ``value`` per key (see the counts version)."""
    vc = value_counts(df, keys, value).withColumn(value, F.col(value).cast("double"))
    return linear_quantiles_from_counts(vc, keys, value, probs, names, slices)


def complement_linear_quantile(universe: DataFrame, members: DataFrame, groups: DataFrame,
                               group: str, value: str, p: float, name: str,
                               slices: int | None = None) -> DataFrame:
    """Linear quantile ``p`` of ``value`` over the universe rows *not* in each group.

    ``universe`` holds one row per entity with a non-null ``value``; ``members``
    holds (group, value) for the entities of each group (a subset of the
    universe); ``groups`` lists every group, including empty ones.  The
    complement is never materialised: with W(v) the group's members at or below v
    and G(v) the universe count at or below v, the complement's k-th value is
    min(x_t, u) where u is the first member value with G(u) - W(u) > k and
    t = k + W(just below u), x_t being the universe's t-th value.  Work is linear
    in the universe plus the memberships; the per-group position lookup joins the
    group list (one row per group) against the distinct universe values.
    """
    g = value_counts(universe.withColumn("_u", F.lit(0)), ["_u"], value)
    g = ordered_cumulative(g, ["_u"], value, "cnt", slices).select(
        value, F.col("cnt").alias("_gc"), F.col("cum_before").alias("_gb"))
    total = universe.count()
    mc = value_counts(members, [group], value)
    mc = ordered_cumulative(mc, [group], value, "cnt", slices).select(
        group, value, F.col("cnt").alias("_wc"), F.col("cum_before").alias("_wb"))
    per = mc.join(g, value)
    size = mc.groupBy(group).agg(F.sum("_wc").alias("_c"))
    base = groups.select(group).distinct().join(size, group, "left").fillna(0, subset=["_c"])
    m = F.lit(total) - F.col("_c")
    h = (m - 1) * F.lit(float(p))
    base = base.withColumn("_h", h).withColumn("_klo", F.floor(h)).withColumn("_khi", F.ceil(h))

    def kth(kcol: str, out: str) -> DataFrame:
        cond = (F.col("_gb") + F.col("_gc") - F.col("_wb") - F.col("_wc")) > F.col(kcol)
        first = per.join(base.select(group, kcol), group).where(cond).groupBy(group).agg(
            F.min(F.struct(F.col(value).alias("u"), F.col("_wb").alias("w"))).alias("_f"))
        need = base.select(group, kcol, "_c").join(first, group, "left").select(
            group, F.col("_f.u").alias("_u1"),
            (F.col(kcol) + F.coalesce(F.col("_f.w"), F.col("_c"))).alias("_t"))
        hit = (F.col("_gb") <= F.col("_t")) & (F.col("_t") < F.col("_gb") + F.col("_gc"))
        # The group list is bounded by the number of groups (one row each).
        xt = g.join(F.broadcast(need), hit).select(group, F.col(value).alias("_xt"))
        return need.join(xt, group, "left").select(
            group, F.least(F.col("_xt"), F.col("_u1")).alias(out))

    lo, hi = kth("_klo", "_lo"), kth("_khi", "_hi")
    res = base.join(lo, group, "left").join(hi, group, "left")
    val = F.col("_lo") + (F.col("_h") - F.col("_klo")) * (F.col("_hi") - F.col("_lo"))
    return res.select(group, F.when(m > 0, val).alias(name))


def rollup_linear_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float],
                            names: Sequence[str]) -> DataFrame:
    """Linear quantiles per ``key`` plus one overall row whose ``key`` is null
    (the shape of ``rollup(key)``), computed without a single-task group."""
    tagged = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_k"),
                       F.col(key).isNull().alias("_null"), F.lit(False).alias("_all"),
                       F.col(value))
    overall = df.select(F.lit("").alias("_k"), F.lit(False).alias("_null"),
                        F.lit(True).alias("_all"), F.col(value))
    q = group_quantiles(tagged.unionByName(overall), ["_k", "_null", "_all"], value,
                        probs, names)
    k = F.when(F.col("_all") | F.col("_null"), F.lit(None)).otherwise(F.col("_k"))
    return q.select(k.cast(df.schema[key].dataType).alias(key), F.col("_all").alias("_overall"),
                    *names)


def global_linear_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list:
    """Exact linear quantiles of a whole column as Python values (one row result)."""
    names = [f"_q{i}" for i in range(len(probs))]
    r = group_quantiles(df.select(F.lit(0).alias("_g"), value), ["_g"], value, probs, names).first()
    return [None if r is None else r[n] for n in names]


CELLS_PER_DOUBLING = 1024


def _cell(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises: values of one cell differ by less than 0.1 %."""
    size = F.floor(F.least(F.log2(F.abs(x)) * CELLS_PER_DOUBLING, F.lit(float(2**21)))) + 2**21
    return F.when(F.isnan(x), 2**23).when(x == 0, 0).otherwise(F.signum(x) * size).cast("int")


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], how: str = "linear") -> DataFrame:
    """Exact quantiles of non-null ``value`` in few groups of any size, as doubles: one row per group with ``n``.

    Rows are first counted in narrow cells of the value, which tells the cells where the wanted
    positions lie.  Only the values in these are then ordered, so hardly any row is shuffled.
    Quantiles are those of ``linear_quantiles`` or, with ``how`` 'lower' and 'next', the sorted values at
    0-based positions floor((n - 1) p) and floor(n p).
    ``df`` is read twice and should be saved if it is costly.
    """
    keys = list(keys)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull()) \
        .withColumn("_cell", _cell(F.col("_x")))
    spots = []
    for p in probs:
        h = (F.col("n") if how == "next" else F.col("n") - 1) * F.lit(float(p))
        spots.append((h, F.floor(h), F.ceil(h) if how == "linear" else F.floor(h)))

    def at(k: Column) -> Column:
        return (F.col("_before") <= k) & (k < F.col("_before") + F.col("_cnt"))

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = x.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_cnt")).select(
        *keys, "_cell", "_cnt", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(group).alias("n"))
    wanted = cells.where(reduce(or_, [at(k) for _, lo, hi in spots for k in (lo, hi)])).drop("_cnt")
    inside = x.join(F.broadcast(wanted), [*keys, "_cell"]).groupBy(*keys, "_cell", "_before", "n", "_x") \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    below = Window.partitionBy(*keys, "_cell").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = inside.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_cnt").over(below), F.lit(0)))
    aggs, out = [], []
    for name, (h, lo, hi) in zip(names, spots):
        aggs += [F.max(F.when(at(k), F.col("_x"))).alias(f"_{name}_{side}") for side, k in (("lo", lo), ("hi", hi))]
        low = F.col(f"_{name}_lo")
        out.append((low + (h - lo) * (F.col(f"_{name}_hi") - low) if how == "linear" else low).alias(name))
    return ranked.groupBy(*keys, "n").agg(*aggs).select(*keys, "n", *out)
