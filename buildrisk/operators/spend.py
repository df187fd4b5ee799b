"""Spend of whole projects: their curves, their position against finished ones, and where rows are lost.

Payment facts are summed per project and posting time before anything is ordered, so a project
with very many payments has at most one row per posting time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import clip, fractional_days, le_band
from buildrisk.functions.stats import linear_quantiles
from buildrisk.operators import burn as B
from buildrisk.operators.curves import piecewise_linear

PROJECT = ["tenant", "project_id"]
STAGES = ("details", "valid", "completed", "burn_rows", "eligible", "clusters")
ELIGIBLE_TOTAL, ELIGIBLE_ROWS = 500_000, 6
CURVE_STEPS = 20  # the expected curve has a knot at every twentieth of planned life
FAST_OR_SLOW = 0.15


def stage_funnel(projects: DataFrame, details: DataFrame, per_time: DataFrame) -> DataFrame:
    """Rows and items of each tenant that reach each of ``STAGES``, zeros included.

    ``per_time`` is saved and has a row per item and posting time: valid, completed (numbers of
    payment facts) and amount (sum of the completed ones).
    """
    burn = per_time.where("completed > 0")
    items = per_time.groupBy(*B.SERIES).agg(
        F.sum("valid").alias("valid"), F.sum("completed").alias("completed"),
        F.count_if(F.col("completed") > 0).alias("burn_rows"), F.sum("amount").alias("amount"))
    eligible = (F.col("amount") > ELIGIBLE_TOTAL) & (F.col("burn_rows") > ELIGIBLE_ROWS)
    chosen = items.where(eligible).select(*B.SERIES)
    clusters = B.posting_clusters(burn.join(chosen, B.SERIES).select(
        *B.SERIES, "posting_date", F.col("amount").cast("double").alias("this_burn")))
    stored = details.groupBy("tenant", "work_item_id").count().groupBy("tenant").agg(
        F.sum("count").alias("details_rows"), F.count(F.lit(1)).alias("details_items"))
    sums = items.groupBy("tenant").agg(
        F.sum("valid").alias("valid_rows"), F.count(F.lit(1)).alias("valid_items"),
        F.sum("completed").alias("completed_rows"), F.count_if(F.col("completed") > 0).alias("completed_items"),
        F.sum("burn_rows").alias("burn_rows_rows"), F.count_if(F.col("completed") > 0).alias("burn_rows_items"),
        F.sum(F.when(eligible, F.col("burn_rows"))).alias("eligible_rows"),
        F.count_if(eligible).alias("eligible_items"), F.count_if(eligible).alias("clusters_items"))
    grouped = clusters.groupBy("tenant").agg(F.count(F.lit(1)).alias("clusters_rows"))
    wide = projects.select("tenant").union(details.select("tenant")).distinct() \
        .join(stored, "tenant", "left").join(sums, "tenant", "left").join(grouped, "tenant", "left")
    return wide.select("tenant", F.inline(F.array(*[
        F.struct(F.lit(k + 1).alias("stage"), F.lit(name).alias("stage_name"),
                 F.coalesce(f"{name}_rows", F.lit(0).cast("long")).alias("rows"),
                 F.coalesce(f"{name}_items", F.lit(0).cast("long")).alias("items"))
        for k, name in enumerate(STAGES)])))


def project_spend_curve(facts: DataFrame) -> DataFrame:
    """Cumulative share of a project's spend against elapsed share, at each payment cluster."""
    burn = facts.groupBy(*PROJECT, "posting_date").agg(F.sum("amount").cast("double").alias("this_burn"))
    clusters = B.posting_clusters(burn.withColumnRenamed("project_id", "item_id")) \
        .withColumnRenamed("item_id", "project_id")
    whole = Window.partitionBy(*PROJECT)
    so_far = whole.orderBy("cluster_seq").rowsBetween(Window.unboundedPreceding, 0)
    c = clusters.select(
        *PROJECT, "cluster_seq", "cluster_end", "cluster_burn",
        F.count(F.lit(1)).over(whole).cast("int").alias("cluster_count"),
        F.sum("cluster_burn").over(whole).alias("total_burn"), F.sum("cluster_burn").over(so_far).alias("_paid"),
        F.min("cluster_end").over(whole).alias("_first"), F.max("cluster_end").over(whole).alias("_last"))
    c = c.withColumn("modeled_days", fractional_days("_last", "_first") + B.PERIOD_DAYS)
    return c.select(
        *PROJECT, "cluster_seq", "cluster_end", "cluster_burn", "cluster_count", "total_burn", "modeled_days",
        ((fractional_days("cluster_end", "_first") + B.PERIOD_DAYS) / F.col("modeled_days")).alias("elapsed_pct"),
        F.when(F.abs("total_burn") > 1e-9, F.col("_paid") / F.col("total_burn")).alias("cumulative_burn_pct"),
        le_band("modeled_days", (60, 180, 365, 730)).alias("duration_band"),
        le_band("cluster_count", (1, 2, 3, 6, 12, 24)).alias("count_band"),
        _amount_band("total_burn", (100_000, 500_000, 1_000_000, 5_000_000, 25_000_000)).alias("size_band"))


def _amount_band(amount: str, bounds: tuple[int, ...]) -> Column:
    return le_band(amount, bounds, f"gt_{bounds[-1]}", fmt=lambda b: f"le_{b}")


def _micros(end: Column | str, start: Column | str) -> Column:
    return B.epoch_micros(end) - B.epoch_micros(start)


def expected_shares(projects: DataFrame, paid: DataFrame) -> list[tuple[float, float]]:
    """(share of planned life, median share paid by then) over finished projects with payments.

    ``projects`` has planned_start, planned_end and signed_value; ``paid`` the amount of each
    project and posting time.  The result has one row per step, or none without such projects.
    """
    life = _micros("planned_end", "planned_start")
    since = _micros("posting_date", "planned_start")
    # First step at whose moment the payment has been made; whole numbers keep moments exact.
    step = F.when(since <= 0, 0).otherwise(F.expr(f"({CURVE_STEPS} * _since + _life - 1) div _life"))
    steps = projects.join(paid, PROJECT).withColumn("_life", life).withColumn("_since", since) \
        .withColumn("_step", step)
    shares = steps.groupBy(*PROJECT).agg(F.first("signed_value").cast("double").alias("value"), *[
        F.coalesce(F.sum(F.when(F.col("_step") <= k, F.col("amount"))).cast("double"), F.lit(0.0)).alias(f"s{k}")
        for k in range(CURVE_STEPS + 1)])
    long = shares.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), clip(F.col(f"s{k}") / F.col("value"), 0.0, 1.0).alias("share"))
        for k in range(CURVE_STEPS + 1)])))
    medians = linear_quantiles(long, ["step"], "share", [0.5], ["share"])
    return sorted((r.step / CURVE_STEPS, r.share) for r in medians.collect())


def spend_position(projects: DataFrame, paid: DataFrame, as_of: datetime) -> DataFrame:
    """Share paid by each project under way at ``as_of`` against what finished projects had paid.

    Arguments as for ``expected_shares``; both are read twice, so ``paid`` should be saved.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    before = paid.where(F.col("posting_date") < now)
    valued = projects.where("signed_value > 0 and planned_start < planned_end")
    knots = expected_shares(valued.where(F.col("planned_end") <= now), before)
    spent = before.groupBy(*PROJECT).agg(F.sum("amount").alias("spent"))
    under_way = valued.where((F.col("planned_start") < now) & (F.col("planned_end") > now)) \
        .join(spent, PROJECT, "left") \
        .withColumn("elapsed_share", _micros(now, "planned_start") / _micros("planned_end", "planned_start")) \
        .withColumn("spent", F.coalesce("spent", F.lit(0)).cast("decimal(38,8)")) \
        .withColumn("spent_share", F.col("spent").cast("double") / F.col("signed_value").cast("double"))
    expected = piecewise_linear(knots, "elapsed_share") if knots else F.lit(None).cast("double")
    difference = F.col("difference")
    return under_way.withColumn("expected_share", expected) \
        .withColumn("difference", clip("spent_share", 0.0, 1.0) - F.col("expected_share")) \
        .select(*PROJECT, "elapsed_share", "spent", "spent_share", "expected_share", "difference",
                F.when(difference > FAST_OR_SLOW, "fast").when(difference < -FAST_OR_SLOW, "slow")
                .when(difference.isNotNull(), "normal").alias("position"))
