"""Delay and overrun labels of paid projects and their summaries.

Delay: planned duration spans the paid contracts (earliest start to latest
closure); actual duration spans the first to last posting plus 30 days for
the final pay period.  ``percent_delayed = 100 * actual / planned - 100``.
Overrun: posted amount against the planned value of the project's contract
items.  Both are cut into three classes at 0 and 25 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.functions.columns import calendar_days, risk_class
from buildrisk.functions.stats import global_linear_quantiles

EXCLUSION_REASONS = (
    "missing_planned_start", "missing_planned_end", "nonpositive_planned_duration",
    "missing_valid_posting_date", "actual_end_before_actual_start", "invalid_percent_delayed")

LABEL_COLUMNS = ("tenant", "project_id", "planned_start", "planned_end", "first_posting",
                 "last_posting", "planned_days", "actual_days", "percent_delayed", "risk_class",
                 "exclusion_reason", "posted_amount", "detail_rows", "pay_dates")


def schedule_delay_labels(facts: DataFrame) -> DataFrame:
    """One row per (tenant, project_id) of the payment facts; columns ``LABEL_COLUMNS``."""
    agg = facts.groupBy("tenant", "project_id").agg(
        F.min("contract_start").alias("planned_start"),
        F.max("contract_closure").alias("planned_end"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
        F.sum("amount").alias("posted_amount"),
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct("posting_date").alias("pay_dates"))
    planned = calendar_days("planned_end", "planned_start").cast("int")
    actual = (calendar_days("last_posting", "first_posting") + 30).cast("int")
    agg = agg.withColumn("planned_days", planned).withColumn("actual_days", actual)
    ok = (F.col("planned_start").isNotNull() & F.col("planned_end").isNotNull()
          & (F.col("planned_days") > 0) & F.col("first_posting").isNotNull()
          & F.col("last_posting").isNotNull())
    pct = F.when(ok, 100.0 * F.col("actual_days") / F.col("planned_days") - 100.0)
    agg = agg.withColumn("percent_delayed", pct)
    reason = (F.when(F.col("planned_start").isNull(), "missing_planned_start")
              .when(F.col("planned_end").isNull(), "missing_planned_end")
              .when(F.col("planned_days") <= 0, "nonpositive_planned_duration")
              .when(F.col("first_posting").isNull() | F.col("last_posting").isNull(),
                    "missing_valid_posting_date")
              .when(F.col("last_posting") < F.col("first_posting"),
                    "actual_end_before_actual_start")
              .when(F.col("percent_delayed").isNull() | F.isnan("percent_delayed"),
                    "invalid_percent_delayed"))
    return (agg.withColumn("risk_class", risk_class("percent_delayed"))
            .withColumn("exclusion_reason", reason)
            .select(*LABEL_COLUMNS))


def delay_class_counts(labels: DataFrame) -> DataFrame:
    """Labelled projects per tenant and delay class with their mean percent delayed."""
    return (labels.where(F.col("risk_class").isNotNull())
            .groupBy("tenant", "risk_class")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.avg("percent_delayed").alias("mean_percent_delayed")))


def planned_item_value(items: DataFrame, contracts: DataFrame) -> DataFrame:
    """Planned value per project: sum of price x quantity over distinct contract items.

    A repeated item row (same tenant and item_id) counts once.  Contracts are
    reduced to one row per (tenant, contract_id) so they never fan out.
    """
    it = (items.where(F.col("module_id") == "CONTMGT")
          .select("tenant", "item_id", F.col("parent_instance_id").alias("contract_id"),
                  "unit_price", "contract_quantity")
          .dropDuplicates(["tenant", "item_id"]))
    ct = contracts.select("tenant", "contract_id", "project_id").dropDuplicates(
        ["tenant", "contract_id"])
    return (it.join(ct, ["tenant", "contract_id"])
            .groupBy("tenant", "project_id")
            .agg(F.sum(F.col("unit_price") * F.col("contract_quantity")).alias("planned_value")))


def budget_overrun_labels(labels: DataFrame, planned: DataFrame) -> DataFrame:
    """Percent overrun of posted amount over planned item value, per labelled project."""
    j = labels.select("tenant", "project_id", "posted_amount").join(
        planned, ["tenant", "project_id"], "left")
    pv = F.col("planned_value")
    pct = F.when((pv > 0) & F.col("posted_amount").isNotNull(),
                 100.0 * F.col("posted_amount").cast("double") / pv.cast("double") - 100.0)
    return (j.withColumn("percent_overrun", pct)
            .select("tenant", "project_id",
                    pv.cast("decimal(38,8)").alias("planned_value"),
                    "posted_amount", "percent_overrun",
                    risk_class("percent_overrun").alias("overrun_class"),
                    F.when(F.col("percent_overrun").isNotNull(),
                           F.col("percent_overrun") > 0).alias("overrun_flag")))


LINEAR_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def label_profile(labels: DataFrame) -> DataFrame:
    """Counts per class and exclusion reason, and the spread of percent delayed.

    Rows (kind, value, count, stat): kind 'class' and 'reason' carry counts;
    kind 'stat' rows carry min, max and linear quantiles in ``stat``.  Class
    counts cover labelled rows and reason counts excluded rows only.
    """
    classes = (labels.where(F.col("risk_class").isNotNull())
               .groupBy(F.col("risk_class").cast("string").alias("value"))
               .agg(F.count(F.lit(1)).alias("count"))
               .select(F.lit("class").alias("kind"), "value", "count",
                       F.lit(None).cast("double").alias("stat")))
    reasons = (labels.where(F.col("exclusion_reason").isNotNull())
               .groupBy(F.col("exclusion_reason").alias("value"))
               .agg(F.count(F.lit(1)).alias("count"))
               .select(F.lit("reason").alias("kind"), "value", "count",
                       F.lit(None).cast("double").alias("stat")))
    x = F.col("percent_delayed")
    names = ["min", "max"] + [f"q{int(round(q * 100)):02d}" for q in LINEAR_QUANTILES]
    qs = global_linear_quantiles(labels.where(x.isNotNull()), "percent_delayed",
                                 list(LINEAR_QUANTILES))
    stats = labels.where(x.isNotNull()).agg(
        F.min(x).alias("min"), F.max(x).alias("max")).withColumn(
        "_q", F.array(*[F.lit(v).cast("double") for v in qs]))
    stats = stats.select(
        F.inline(F.arrays_zip(
            F.array(*[F.lit(n) for n in names]).alias("value"),
            F.concat(F.array("min", "max"), F.col("_q")).alias("stat"))))
    stats = stats.select(F.lit("stat").alias("kind"), "value",
                         F.lit(None).cast("long").alias("count"), "stat")
    return classes.unionByName(reasons).unionByName(stats)
