"""Change orders: where in a project's planned life they happen, and what they add.

Both change-order extracts copy the project's planned start, end and
duration onto every row.  A lifecycle percent places a time inside that
envelope: ``100 * fractional days since planned start / planned days``,
unclipped, NULL unless the duration is positive and both times exist.
Exact repeated extract rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import add_fractional_days, band, fractional_days
from buildrisk.functions.stats import linear_quantiles

LIFECYCLE_BOUNDS = (0, 25, 50, 75, 100, 125, 150, 200, 300, 500, 1000)
LIFECYCLE_BANDS = ("<0%",) + tuple(f"le_{b}" for b in LIFECYCLE_BOUNDS[1:]) + ("gt_1000",)
EARLY_FRACTION = 0.5


def lifecycle_pct(df: DataFrame, ts: str) -> Column:
    dur = F.col("project_planned_duration_days")
    return F.when((dur > 0) & F.col("project_planned_start_date").isNotNull()
                  & F.col(ts).isNotNull(),
                  100.0 * fractional_days(ts, "project_planned_start_date") / dur)


def lifecycle_band(pct: str | Column) -> Column:
    return band(pct, LIFECYCLE_BOUNDS, LIFECYCLE_BANDS[:-1], LIFECYCLE_BANDS[-1])


def valid_envelope() -> Column:
    s, e = F.col("project_planned_start_date"), F.col("project_planned_end_date")
    return s.isNotNull() & e.isNotNull() & (e > s)


def change_order_lifecycle(time_orders: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """One row per distinct extract row of either table with lifecycle positions.

    Columns: source, tenant, project_id, id, change_order_id, created_pct,
    created_band, approved_pct, approved_band, valid_envelope, amount,
    positive, negative, absolute.
    """
    def shape(df: DataFrame, source: str, id_col: str, amount: Column) -> DataFrame:
        d = df.distinct()
        cp = lifecycle_pct(d, "change_order_created_on")
        ap = lifecycle_pct(d, "change_order_approved_on")
        a = amount.cast("double")
        return d.select(
            F.lit(source).alias("source"), "tenant", "project_id", F.col(id_col).alias("id"),
            "change_order_id", cp.alias("created_pct"), lifecycle_band(cp).alias("created_band"),
            ap.alias("approved_pct"), lifecycle_band(ap).alias("approved_band"),
            valid_envelope().alias("valid_envelope"), a.alias("amount"),
            F.when(a.isNotNull(), F.greatest(a, F.lit(0.0))).alias("positive"),
            F.when(a.isNotNull(), F.least(a, F.lit(0.0))).alias("negative"),
            F.abs(a).alias("absolute"))
    return shape(time_orders, "time", "change_order_id", F.col("added_days")).unionByName(
        shape(budget_lines, "budget", "change_order_item_id", F.col("amount_delta_primary")))


def _early_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(projects, early rows) of a deduplicated change-order extract."""
    d = df.distinct()
    dur = F.col("project_planned_duration_days")
    envelope = valid_envelope() & (dur > 0)
    projects = d.where(envelope).select("tenant", "project_id").distinct()
    cutoff = add_fractional_days("project_planned_start_date", dur * EARLY_FRACTION)
    early = (d.where((F.col("is_approved") == 1)
                     & (F.col("change_order_approved_on") <= cutoff))
             .withColumn("_pct", lifecycle_pct(d, "change_order_approved_on")))
    return projects, early


def _band_counts() -> list[Column]:
    p = F.col("_pct")
    return [F.count_if(p <= 0).alias("band_le0"),
            F.count_if((p > 0) & (p <= 25)).alias("band_le25"),
            F.count_if((p > 25) & (p <= 50)).alias("band_le50")]


def early_time_change_features(time_orders: DataFrame) -> DataFrame:
    """Per project: time extensions approved before half the planned duration."""
    projects, early = _early_rows(time_orders)
    d = F.col("added_days")
    agg = early.groupBy("tenant", "project_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("change_order_id").alias("orders"),
        F.sum(d).alias("sum_days"), F.avg(d).alias("mean_days"),
        F.percentile(d, 0.5).alias("median_days"), F.max(d).alias("max_days"),
        F.min("_pct").alias("first_pct"), F.max("_pct").alias("last_pct"), *_band_counts())
    zero = ["rows", "orders", "sum_days", "mean_days", "median_days", "max_days", "band_le0",
            "band_le25", "band_le50"]
    return projects.join(agg, ["tenant", "project_id"], "left").fillna(0, subset=zero).select(
        "tenant", "project_id", "rows", "orders", "sum_days", "mean_days", "median_days",
        "max_days", "first_pct", "last_pct", "band_le0", "band_le25", "band_le50")


def early_budget_change_features(budget_lines: DataFrame, planned_value: DataFrame) -> DataFrame:
    """Per project: budget lines approved before half the planned duration.

    ``planned_value`` has (tenant, project_id, planned_value); shares over
    it are 0 when it is missing or 0.
    """
    projects, early = _early_rows(budget_lines)
    a = F.col("amount_delta_primary").cast("double")
    agg = early.groupBy("tenant", "project_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("change_order_id").alias("orders"),
        F.sum(a).alias("net"), F.sum(F.when(a > 0, a)).alias("positive"),
        F.sum(F.when(a < 0, a)).alias("negative"), F.sum(F.abs(a)).alias("absolute"),
        F.avg(a).alias("mean_line"), F.percentile(a, 0.5).alias("median_line"),
        F.min(a).alias("min_line"), F.max(a).alias("max_line"),
        F.min("_pct").alias("first_pct"), F.max("_pct").alias("last_pct"), *_band_counts())
    out = (projects.join(agg, ["tenant", "project_id"], "left")
           .join(planned_value, ["tenant", "project_id"], "left"))
    pv = F.col("planned_value").cast("double")
    sums = ["net", "positive", "negative", "absolute"]
    out = out.fillna(0, subset=["lines", "orders", "band_le0", "band_le25", "band_le50",
                                "mean_line", "median_line", "min_line", "max_line"] + sums)
    shares = [F.coalesce(F.when(pv != 0, F.col(s) / pv), F.lit(0.0)).alias(f"{s}_share")
              for s in sums]
    return out.select("tenant", "project_id", "lines", "orders", *sums, *shares, "mean_line",
                      "median_line", "min_line", "max_line", "first_pct", "last_pct",
                      "band_le0", "band_le25", "band_le50")


def early_change_report(time_orders: DataFrame, time_features: DataFrame) -> DataFrame:
    """Projects with any change order and projects with early ones (one row)."""
    anyp = time_orders.select("tenant", "project_id").distinct().count()
    early = time_features.agg(F.count_if(F.col("rows") > 0).alias("projects_with_early"),
                              F.count(F.lit(1)).alias("projects_with_envelope"))
    return early.select(F.lit(anyp).cast("long").alias("projects_with_change_orders"),
                        "projects_with_early", "projects_with_envelope")


def lifecycle_band_summary(lifecycle: DataFrame, spark: SparkSession) -> DataFrame:
    """Per source, timing basis and band (all twelve plus NULL, empty ones kept)."""
    long = lifecycle.select(
        "source", "tenant", "project_id", "change_order_id", "amount",
        F.inline(F.array(
            F.struct(F.lit("created").alias("basis"), F.col("created_band").alias("band")),
            F.struct(F.lit("approved").alias("basis"), F.col("approved_band").alias("band")))))
    agg = long.groupBy("source", "basis", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tenant", "change_order_id").alias("orders"),
        F.count_distinct("tenant", "project_id").alias("projects"),
        F.sum("amount").alias("total"), F.avg("amount").alias("mean"))
    keyed = long.withColumn("_band", F.coalesce("band", F.lit("\u0000")))
    med = linear_quantiles(keyed, ["source", "basis", "_band"], "amount", [0.5], ["median"])
    med = med.select("source", "basis", F.when(F.col("_band") != "\u0000", F.col("_band"))
                     .alias("band"), "median")
    agg = agg.alias("x").join(med.alias("y"), (F.col("x.source") == F.col("y.source"))
                              & (F.col("x.basis") == F.col("y.basis"))
                              & F.col("x.band").eqNullSafe(F.col("y.band")), "left") \
        .select("x.*", "y.median")
    grid = spark.createDataFrame(
        [(s, b, n) for s in ("time", "budget") for b in ("created", "approved")
         for n in LIFECYCLE_BANDS + (None,)], "source string, basis string, band string")
    j = grid.alias("g").join(
        F.broadcast(agg).alias("a"),
        (F.col("g.source") == F.col("a.source")) & (F.col("g.basis") == F.col("a.basis"))
        & F.col("g.band").eqNullSafe(F.col("a.band")), "left")
    return j.select("g.source", "g.basis", "g.band",
                    F.coalesce("a.rows", F.lit(0)).alias("rows"),
                    F.coalesce("a.orders", F.lit(0)).alias("orders"),
                    F.coalesce("a.projects", F.lit(0)).alias("projects"),
                    "a.total", "a.mean", "a.median")


def late_change_activity(lifecycle: DataFrame) -> DataFrame:
    """Activity strictly beyond 100 % of planned life, per source and tenant and overall."""
    p = F.col("approved_pct")
    late = p > 100
    agg = lifecycle.rollup("source", "tenant").agg(
        F.grouping("source").alias("_g"),
        F.count_if(late).alias("late_rows"), F.count(p).alias("_with_pct"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"))
    return agg.where(F.col("_g") == 0).select(
        "source", "tenant", "late_rows",
        (F.col("late_rows") / F.greatest(F.col("_with_pct"), F.lit(1))).alias("late_share"),
        "late_amount")


def change_order_coverage(budget_lines: DataFrame) -> DataFrame:
    """Per tenant and line type: completeness of dates and primary vs full-replacement totals."""
    d = budget_lines.distinct()
    prim = F.col("amount_delta_primary").cast("double")
    agg = d.groupBy("tenant", F.col("change_order_item_lifecycle_type").alias("lifecycle_type")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((F.col("is_approved") == 1).cast("double")).alias("approved_share"),
        F.avg(valid_envelope().cast("double")).alias("valid_envelope_share"),
        F.avg(F.col("change_order_created_on").isNotNull().cast("double")).alias("created_share"),
        F.avg(F.col("change_order_approved_on").isNotNull().cast("double"))
        .alias("approved_on_share"),
        F.sum(prim).alias("primary_total"),
        F.sum(F.col("amount_delta_if_full_replacement").cast("double")).alias("full_total"))
    keyed = d.select("tenant", F.coalesce(F.col("change_order_item_lifecycle_type"),
                                          F.lit("\u0000")).alias("_lt"), prim.alias("_p"))
    q = linear_quantiles(keyed, ["tenant", "_lt"], "_p", [0.01, 0.5, 0.99],
                         ["_q0", "_q1", "_q2"])
    q = q.select("tenant", F.when(F.col("_lt") != "\u0000", F.col("_lt")).alias("_lt"),
                 F.array("_q0", "_q1", "_q2").alias("_q"))
    agg = agg.alias("x").join(q.alias("y"), (F.col("x.tenant") == F.col("y.tenant"))
                              & F.col("x.lifecycle_type").eqNullSafe(F.col("y._lt")), "left") \
        .select("x.*", "y._q")
    return agg.select("tenant", "lifecycle_type", "lines", "approved_share",
                      "valid_envelope_share", "created_share", "approved_on_share",
                      "primary_total", "full_total", F.col("_q")[0].alias("primary_p01"),
                      F.col("_q")[1].alias("primary_p50"), F.col("_q")[2].alias("primary_p99"))


def population_mix(labels: DataFrame, time_orders: DataFrame) -> DataFrame:
    """Delay-class crosstab of projects with and without time change orders, with margins."""
    has = time_orders.select("tenant", "project_id").distinct().withColumn("_has", F.lit(1))
    rows = (labels.where(F.col("risk_class").isNotNull()).select("tenant", "project_id",
                                                                  "risk_class")
            .join(has, ["tenant", "project_id"], "left")
            .withColumn("flag", F.coalesce("_has", F.lit(0)).cast("int")))
    cube = rows.cube("flag", "risk_class").agg(
        F.grouping("flag").alias("_gf"), F.grouping("risk_class").alias("_gc"),
        F.count(F.lit(1)).alias("projects"))
    w = Window.partitionBy("flag", "_gf")
    total = F.max(F.when(F.col("_gc") == 1, F.col("projects"))).over(w)
    return cube.select("flag", "risk_class", "projects",
                       (F.col("projects") / total).alias("row_share"))
