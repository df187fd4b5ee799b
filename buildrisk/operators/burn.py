"""Payment burn series: baselines, interval exposure, clusters and spend curves.

A burn series is one pay item (tenant, item_id).  Burn rows sum the payment
facts of a series to one row per posting time, so even the hottest item is
reduced by map-side partial aggregation to at most one row per posting time
before any per-series window runs.  All later windows partition by series
and order by time; the series-level aggregates reuse that partitioning.  A
series of more than ``SERIES_ROWS`` rows is ordered in slices instead.

Gaps and spans are fractional days unless said otherwise.  The modelled
duration of a series adds 30 days once for its final pay period.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import (calendar_days, clip, fractional_days, le_band,
                                         safe_div)
from buildrisk.functions.stats import (global_linear_quantiles, group_quantiles, linear_quantiles,
                                       ordered_cumulative)
from buildrisk.sources.workspace import saved

SERIES = ["item_id", "tenant"]  # in this order, as windows sort by the first key first and tenants are few
PERIOD_DAYS = 30
CLUSTER_GAP_DAYS = 3.0
SERIES_ROWS = 1_000_000  # of a series that one task orders


def _series_window(order: str = "posting_date") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), c)


def burn_rows(facts: DataFrame) -> DataFrame:
    """One row per series and posting time: tenant, item_id, posting_date, this_burn."""
    return (facts.groupBy("tenant", "item_id", "posting_date")
            .agg(F.sum("amount").cast("double").alias("this_burn")))


def series_totals(burn: DataFrame) -> DataFrame:
    """Per series: first and last posting, pay groups and total (partial aggregation, so a
    series holding a tenth of all rows is summed across many tasks)."""
    return burn.groupBy(*SERIES).agg(
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
        F.count(F.lit(1)).alias("pay_groups"), F.sum("this_burn").alias("_total"))


def burn_baselines(burn: DataFrame) -> DataFrame:
    """Each burn row against the series' monthly and per-pay-group rates."""
    b = burn.join(series_totals(burn).hint("shuffle_hash"), SERIES)  # the burn rows are sorted later, by time
    span = calendar_days("last_posting", "first_posting").cast("int")
    b = (b.withColumn("span_days", span)
         .withColumn("modeled_days", (F.col("span_days") + PERIOD_DAYS).cast("int")))
    b = (b.withColumn("monthly_rate", F.col("_total") / (F.col("modeled_days") / PERIOD_DAYS))
         .withColumn("group_rate", F.col("_total") / F.col("pay_groups")))
    b = (b.withColumn("delta_month", F.col("this_burn") - F.col("monthly_rate"))
         .withColumn("delta_month_pct", safe_div(100.0 * F.col("delta_month"), "monthly_rate"))
         .withColumn("delta_group", F.col("this_burn") - F.col("group_rate"))
         .withColumn("delta_group_pct", safe_div(100.0 * F.col("delta_group"), "group_rate")))
    return b.select("tenant", "item_id", "posting_date", "this_burn", "first_posting",
                    "last_posting", "pay_groups", "span_days", "modeled_days", "monthly_rate",
                    "group_rate", "delta_month", "delta_month_pct", "delta_group",
                    "delta_group_pct")


def interval_exposure(baselines: DataFrame, most_rows: int = SERIES_ROWS) -> DataFrame:
    """Per burn row: position in the series, gap since the previous payment, and the
    burn the monthly rate predicts over that gap."""
    long = baselines.where(F.col("pay_groups") > most_rows).select(*SERIES).distinct()
    e = by_length(baselines, long, ordered_positions, sliced_positions).withColumn("_n", F.col("pay_groups"))
    span = fractional_days("last_posting", "first_posting")
    e = (e.withColumn("seq_fraction", F.when(F.col("_n") > 1, (F.col("seq") - 1)
                                             / (F.col("_n") - 1)).otherwise(0.0))
         .withColumn("time_fraction",
                     F.when(span > 0, fractional_days("posting_date", "first_posting") / span)
                     .otherwise(0.0))
         .withColumn("gap_days", F.when(F.col("seq") == 1, F.lit(float(PERIOD_DAYS)))
                     .otherwise(fractional_days("posting_date", "_prev")))
         .withColumn("baseline", F.col("monthly_rate") * F.col("gap_days") / PERIOD_DAYS))
    e = (e.withColumn("delta", F.col("this_burn") - F.col("baseline"))
         .withColumn("delta_pct", safe_div(100.0 * F.col("delta"), "baseline"))
         .withColumn("ratio", safe_div("this_burn", "baseline")))
    return e.select("tenant", "item_id", "posting_date", F.col("seq").cast("int"),
                    "seq_fraction", "time_fraction", "gap_days", "baseline", "delta",
                    "delta_pct", "ratio", "this_burn", "monthly_rate", "pay_groups")


GAP_BOUNDS = (0.5, 3, 14, 20, 45, 59)


def gap_regime(exposure: DataFrame) -> Column:
    return F.when(F.col("seq") == 1, F.lit("first")).otherwise(le_band("gap_days", GAP_BOUNDS))


def gap_regime_summary(exposure: DataFrame) -> DataFrame:
    """Gap and interval-deviation distribution per gap regime."""
    e = exposure.withColumn("regime", gap_regime(exposure))
    d = F.col("delta_pct")
    nn = F.count(d)
    agg = e.groupBy("regime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tenant", "item_id").alias("series"),
        nn.alias("_nn"),
        F.count_if((d >= -25) & (d <= 25)).alias("_w25"),
        F.count_if(d > 100).alias("_a100"),
        F.count_if(d < -100).alias("_b100"))
    g = group_quantiles(e, ["regime"], "gap_days", [0.5, 0.95], ["median_gap", "p95_gap"])
    m = group_quantiles(e, ["regime"], "delta_pct", [0.5], ["median_delta_pct"])
    agg = agg.join(g.drop("n"), "regime", "left").join(m.drop("n"), "regime", "left")
    # One row per regime: a result-sized window.
    total = Window.partitionBy()
    return agg.select(
        "regime", "rows",
        (F.col("rows") / F.sum("rows").over(total)).alias("share"),
        "series", "median_gap", "p95_gap", "median_delta_pct",
        safe_div("_w25", "_nn").alias("within_25_share"),
        safe_div("_a100", "_nn").alias("above_100_share"),
        safe_div("_b100", "_nn").alias("below_minus_100_share"))


def by_length(rows: DataFrame, long: DataFrame, ordered: Callable[[DataFrame], DataFrame],
              sliced: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``sliced`` for the ``long`` series, which one task cannot order, and ``ordered`` for the others."""
    names = long.collect()  # at most one series for every SERIES_ROWS rows
    if not names:
        return ordered(rows)
    names = F.broadcast(rows.sparkSession.createDataFrame(names, rows.select(*SERIES).schema))
    return ordered(rows.join(names, SERIES, "left_anti")).unionByName(sliced(rows.join(names, SERIES, "left_semi")))


def ordered_positions(rows: DataFrame) -> DataFrame:
    """Add each row's 1-based ``seq`` in its series and the previous posting time ``_prev``; posting times are distinct."""
    w = _series_window()
    return rows.withColumn("seq", F.row_number().over(w)).withColumn("_prev", F.lag("posting_date").over(w))


def sliced_positions(rows: DataFrame) -> DataFrame:
    """``ordered_positions`` from sliced cumulative counts, so a long series is spread over tasks."""
    key = [*SERIES, "posting_date"]
    t = rows.select(*key).distinct().withColumn("_one", F.lit(1)).withColumn("_t", epoch_micros("posting_date"))
    seq = ordered_cumulative(t, SERIES, "posting_date", "_one") \
        .select(*key, (F.col("cum_before") + 1).cast("int").alias("seq"))
    back = F.timestamp_add("MICROSECOND", F.col("cum_before"), F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"))
    prev = ordered_cumulative(t, SERIES, "posting_date", "_t", how="max").select(*key, back.alias("_prev"))
    return rows.join(seq, key).join(prev, key).select(*rows.columns, "seq", "_prev")


def posting_clusters(burn: DataFrame, gap_days: float = CLUSTER_GAP_DAYS, most_rows: int = SERIES_ROWS) -> DataFrame:
    """Sessionise each series: a row more than ``gap_days`` after the previous one
    starts a new cluster (a gap of exactly ``gap_days`` joins).  Series of more than
    ``most_rows`` rows are cut into slices, so that none sits in a single task."""
    new = F.when(F.col("_prev").isNull() | (fractional_days("posting_date", "_prev") > gap_days), 1).otherwise(0)

    def ordered(burn: DataFrame) -> DataFrame:
        w = _series_window().rowsBetween(Window.unboundedPreceding, 0)
        return ordered_positions(burn).withColumn("cluster_seq", F.sum(new).over(w).cast("int"))

    def sliced(burn: DataFrame) -> DataFrame:
        starts = sliced_positions(burn).withColumn("_new", new)
        run = ordered_cumulative(starts.select(*SERIES, "posting_date", "_new"), SERIES, "posting_date", "_new") \
            .select(*SERIES, "posting_date", (F.col("cum_before") + F.col("_new")).cast("int").alias("cluster_seq"))
        return starts.drop("_new").join(run, [*SERIES, "posting_date"]).select(*burn.columns, "seq", "_prev", "cluster_seq")

    long = burn.groupBy(*SERIES).count().where(F.col("count") > most_rows).select(*SERIES)
    return (by_length(burn, long, ordered, sliced).groupBy("tenant", "item_id", "cluster_seq")
            .agg(F.min("posting_date").alias("cluster_start"),
                 F.max("posting_date").alias("cluster_end"),
                 F.sum("this_burn").alias("cluster_burn"),
                 F.count(F.lit(1)).alias("rows")))


def train_split_of(item_id: str | Column) -> Column:
    """'test' when the first 8 hex digits of MD5(item_id text) mod 5 = 0, else 'train'."""
    c = F.col(item_id) if isinstance(item_id, str) else item_id
    n = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("long")
    return F.when(n % 5 == 0, F.lit("test")).otherwise(F.lit("train"))


def cumulative_spend_curve(clusters: DataFrame) -> DataFrame:
    """Cumulative share of spend against elapsed share of modelled duration per cluster."""
    w = Window.partitionBy(*SERIES).orderBy("cluster_seq")
    whole = Window.partitionBy(*SERIES)
    # The running total comes first, as the other windows then need no sort of their own.
    c = (clusters.withColumn("_running", F.sum("cluster_burn").over(
             w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_first_end", F.min("cluster_end").over(whole))
         .withColumn("_last_end", F.max("cluster_end").over(whole))
         .withColumn("item_total_burn", F.sum("cluster_burn").over(whole))
         .withColumn("cluster_count", F.count(F.lit(1)).over(whole).cast("int")))
    c = c.withColumn("item_modeled_days",
                     fractional_days("_last_end", "_first_end") + PERIOD_DAYS)
    x = (fractional_days("cluster_end", "_first_end") + PERIOD_DAYS) / F.col("item_modeled_days")
    y = F.when(F.abs("item_total_burn") > 1e-9, F.col("_running") / F.col("item_total_burn"))
    return c.select("tenant", "item_id", train_split_of("item_id").alias("train_split"),
                    "cluster_seq", "cluster_count", clip(x, 0.0, 1.0).alias("elapsed_pct"),
                    y.alias("cumulative_burn_pct"), "cluster_burn", "item_total_burn",
                    "item_modeled_days")


def trailing_burn(clusters: DataFrame, days: int = 30) -> DataFrame:
    """Spend of the same series in [cluster_end - days, cluster_end], both ends included."""
    micros = days * 86_400_000_000
    w = (Window.partitionBy(*SERIES).orderBy(F.col("_t"))
         .rangeBetween(-micros, 0))
    return (clusters.withColumn("_t", epoch_micros("cluster_end"))
            .select("tenant", "item_id", "cluster_seq", "cluster_end",
                    F.sum("cluster_burn").over(w).alias(f"trailing_{days}")))


def curve_quality_profile(curve: DataFrame) -> DataFrame:
    """Per (tenant, split) and per split over all tenants: curve point quality."""
    w = Window.partitionBy(*SERIES).orderBy("cluster_seq")
    y = F.col("cumulative_burn_pct")
    drops = curve.withColumn("_drop", (F.lag(y).over(w) - y) > 1e-9)
    per_series = saved(drops.groupBy("tenant", "item_id", "train_split").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("elapsed_pct").alias("_min_x"),
        F.max("elapsed_pct").alias("_max_x"), F.min(y).alias("_min_y"),
        F.max(y).alias("_max_y"), F.count_if(F.col("cluster_burn") < 0).alias("_neg"),
        F.max(F.coalesce(F.col("_drop"), F.lit(False))).alias("_falls"),
        F.first("cluster_count").alias("_clusters")))
    out = per_series.rollup("train_split", "tenant").agg(
        F.grouping("train_split").alias("_g"),
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("series"),
        F.min("_min_x").alias("min_x"), F.max("_max_x").alias("max_x"),
        F.min("_min_y").alias("min_y"), F.max("_max_y").alias("max_y"),
        F.sum("_neg").alias("negative_clusters"),
        F.count_if("_falls").alias("falling_series"))
    per = group_quantiles(per_series, ["train_split", "tenant"], "_clusters", [0.5],
                          ["median_clusters"]).drop("n")
    pooled = group_quantiles(per_series, ["train_split"], "_clusters", [0.5],
                             ["median_clusters"]).drop("n") \
        .withColumn("tenant", F.lit(None).cast("string"))
    med = per.unionByName(pooled)
    out = out.where(F.col("_g") == 0)
    return out.alias("o").join(
        med.alias("m"), F.col("o.train_split").eqNullSafe(F.col("m.train_split"))
        & F.col("o.tenant").eqNullSafe(F.col("m.tenant")), "left").select(
        "o.tenant", "o.train_split", "rows", "series", "min_x", "max_x", "min_y", "max_y",
        "negative_clusters", "falling_series", "median_clusters")


ARCHETYPE_POINTS = (0.25, 0.5, 0.75)


def anchored_knots(curve: DataFrame) -> DataFrame:
    """Curve points with y clipped to [0, 1] plus anchors (0, 0) and (1, 1).

    On equal x the later point in cluster order wins, the (1, 1) anchor last.
    Keeps series with >= 2 non-null points.  Columns: tenant, item_id, x, y.
    """
    pts = curve.where(F.col("cumulative_burn_pct").isNotNull())
    counts = pts.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    pts = pts.join(counts.select(*SERIES), SERIES, "left_semi")
    body = pts.select(*SERIES, F.col("elapsed_pct").alias("x"),
                      clip("cumulative_burn_pct", 0.0, 1.0).alias("y"),
                      F.col("cluster_seq").cast("long").alias("_order"))
    keys = pts.select(*SERIES).distinct()
    lo = keys.select(*SERIES, F.lit(0.0).alias("x"), F.lit(0.0).alias("y"),
                     F.lit(-1).cast("long").alias("_order"))
    hi = keys.select(*SERIES, F.lit(1.0).alias("x"), F.lit(1.0).alias("y"),
                     F.lit(2**62).cast("long").alias("_order"))
    allp = body.unionByName(lo).unionByName(hi)
    return (allp.groupBy(*SERIES, "x").agg(F.max_by("y", "_order").alias("y")))


def interpolate_at(knots: DataFrame, keys: list[str], points: tuple[float, ...],
                   names: list[str]) -> DataFrame:
    """Linear interpolation of each key's (x, y) knots at fixed x values."""
    w = Window.partitionBy(*keys).orderBy("x")
    seg = (knots.withColumn("_x1", F.lead("x").over(w))
           .withColumn("_y1", F.lead("y").over(w)))
    aggs = []
    for t, nm in zip(points, names):
        inside = (F.col("x") <= t) & (F.lit(t) < F.col("_x1"))
        val = F.col("y") + (F.col("_y1") - F.col("y")) * (t - F.col("x")) / (F.col("_x1") - F.col("x"))
        exact_last = F.col("_x1").isNull() & (F.col("x") == t)
        aggs.append(F.max(F.when(inside, val).when(exact_last, F.col("y"))).alias(nm))
    return seg.groupBy(*keys).agg(*aggs)


def curve_archetypes(curve: DataFrame) -> DataFrame:
    """Classify each series' spend curve by interpolated spend at 25/50/75 % elapsed."""
    y = interpolate_at(anchored_knots(curve), SERIES, ARCHETYPE_POINTS, ["y25", "y50", "y75"])
    arch = (F.when(F.col("y25") >= 0.6, "front_loaded").when(F.col("y75") <= 0.6, "back_loaded")
            .when(F.col("y50") >= 0.6, "early_mid").when(F.col("y50") <= 0.4, "late_mid")
            .otherwise("balanced"))
    return y.select("tenant", "item_id", "y25", "y50", "y75", arch.alias("archetype"))


def burn_reconciliation(baselines: DataFrame, exposure: DataFrame) -> DataFrame:
    """Per series: paid total vs interval allocations, rate check and count check."""
    b = baselines.groupBy(*SERIES).agg(
        F.sum("this_burn").alias("actual_total"), F.first("monthly_rate").alias("_rate"),
        F.first("modeled_days").alias("_mdays"), F.first("pay_groups").alias("_groups"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.to_date("posting_date")).alias("distinct_dates"))
    e = exposure.groupBy(*SERIES).agg(F.sum("baseline").alias("allocated_total"))
    j = b.join(e, SERIES)
    return j.select(
        "tenant", "item_id", "actual_total", "allocated_total",
        (F.col("actual_total") - F.col("allocated_total")).alias("diff"),
        (F.abs(F.col("_rate") * F.col("_mdays") / PERIOD_DAYS - F.col("actual_total"))
         <= 0.01).alias("rate_check"),
        "rows", "distinct_dates", (F.col("_groups") == F.col("rows")).alias("count_check"))


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """One row: median and max |diff|, series within 1 and within 100."""
    d = F.abs("diff")
    med = global_linear_quantiles(recon.select(d.alias("_d")), "_d", [0.5])[0]
    return recon.agg(F.count(F.lit(1)).alias("series"),
                     F.lit(med).cast("double").alias("median_abs_diff"),
                     F.max(d).alias("max_abs_diff"),
                     F.count_if(d <= 1).alias("within_1"), F.count_if(d <= 100).alias("within_100"))


def burn_volatility(baselines: DataFrame) -> DataFrame:
    """Per series: sign counts and spread of deviations from the monthly rate."""
    ratio = safe_div("this_burn", "monthly_rate")
    p = F.col("delta_month_pct")
    agg = baselines.groupBy(*SERIES).agg(
        F.count_if(F.col("delta_month") > 0).alias("positive"),
        F.count_if(F.col("delta_month") < 0).alias("negative"),
        F.count_if(F.col("delta_month") == 0).alias("zero"),
        F.min(p).alias("min_delta_pct"),
        F.max(p).alias("max_delta_pct"), F.avg(F.abs(p)).alias("mean_abs_delta_pct"),
        F.stddev_pop("this_burn").alias("_sd"), F.avg("this_burn").alias("_mean"),
        F.avg(ratio).alias("ratio_mean"), F.stddev_pop(ratio).alias("ratio_std"),
        F.max(ratio).alias("ratio_max"))
    # Per-series medians through distributed ranks: one series may hold a tenth of all rows.
    med = linear_quantiles(baselines, SERIES, "delta_month_pct", [0.5], ["median_delta_pct"])
    agg = agg.join(med.drop("n"), SERIES, "left")
    return agg.select("tenant", "item_id", "positive", "negative", "zero", "min_delta_pct",
                      "median_delta_pct", "max_delta_pct", "mean_abs_delta_pct",
                      safe_div("_sd", "_mean").alias("cv"), "ratio_mean", "ratio_std",
                      "ratio_max")


SEQ_BOUNDS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
SHAPE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def burn_shape_summary(exposure: DataFrame) -> DataFrame:
    """Lower quantiles of payment-to-baseline ratio by position band of the payment."""
    e = (exposure.where(F.col("ratio").isNotNull())
         .withColumn("band", le_band("seq_fraction", SEQ_BOUNDS)))
    q = group_quantiles(e, ["band"], "ratio", SHAPE_QUANTILES, ["q10", "q25", "q50", "q75", "q90"], how="lower")
    totals = e.groupBy("band").agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum("this_burn").alias("total_burn"),
                                   F.avg((F.col("this_burn") < 0).cast("double"))
                                   .alias("negative_share"))
    return totals.join(q, ["band"]).select("band", "rows", "q10", "q25", "q50", "q75", "q90",
                                           "total_burn", "negative_share")


def eligible_burn_series(baselines: DataFrame, min_total: float = 500_000.0,
                         min_groups: int = 6) -> DataFrame:
    """Series large and active enough for burn modelling."""
    s = baselines.groupBy(*SERIES).agg(
        F.sum("this_burn").alias("total"), F.first("pay_groups").alias("pay_groups"),
        F.first("modeled_days").alias("modeled_days"),
        F.first("monthly_rate").alias("monthly_rate"))
    return s.where((F.col("total") > min_total) & (F.col("pay_groups") > min_groups)) \
        .select("tenant", "item_id", "total", "pay_groups", "modeled_days", "monthly_rate")
