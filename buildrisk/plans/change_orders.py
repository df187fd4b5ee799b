"""Jobs: change-order lifecycle positions, early change features and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildrisk.operators import change_orders as CO
from buildrisk.operators import labels as L
from buildrisk.plans import common as C
from buildrisk.sources.workspace import run_dir

LIFECYCLE_COLUMNS = ("source", "tenant", "project_id", "id", "created_pct", "created_band",
                     "approved_pct", "approved_band", "valid_envelope", "amount", "positive",
                     "negative", "absolute")


def _pct_band_sql(ts: str) -> str:
    pct = (f"CASE WHEN project_planned_duration_days > 0 AND project_planned_start_date IS NOT "
           f"NULL AND {ts} IS NOT NULL THEN 100.0 * (epoch_us({ts}) - "
           f"epoch_us(project_planned_start_date)) / 86400000000.0 / "
           f"project_planned_duration_days END")
    return pct


def _band_sql(p: str) -> str:
    bounds = [25, 50, 75, 100, 125, 150, 200, 300, 500, 1000]
    parts = [f"WHEN {p} <= 0 THEN '<0%'"] + [f"WHEN {p} <= {b} THEN 'le_{b}'" for b in bounds]
    return f"CASE WHEN {p} IS NULL THEN NULL {' '.join(parts)} ELSE 'gt_1000' END"


def _lifecycle_sql(table: str, source: str, id_col: str, amount: str) -> str:
    return f"""
SELECT '{source}' AS source, tenant, project_id, {id_col} AS id, change_order_id,
  cp AS created_pct, {_band_sql('cp')} AS created_band,
  ap AS approved_pct, {_band_sql('ap')} AS approved_band,
  project_planned_start_date IS NOT NULL AND project_planned_end_date IS NOT NULL
    AND project_planned_end_date > project_planned_start_date AS valid_envelope,
  CAST({amount} AS DOUBLE) AS amount,
  CASE WHEN {amount} IS NOT NULL THEN greatest(CAST({amount} AS DOUBLE), 0.0) END AS positive,
  CASE WHEN {amount} IS NOT NULL THEN least(CAST({amount} AS DOUBLE), 0.0) END AS negative, abs(CAST({amount} AS DOUBLE)) AS absolute
FROM (SELECT *, {_pct_band_sql('change_order_created_on')} AS cp,
             {_pct_band_sql('change_order_approved_on')} AS ap
      FROM (SELECT DISTINCT * FROM {table}) d) x
"""


# DuckDB statements over the raw tables, used to cross-check the Spark jobs.
CHANGE_ORDER_LIFECYCLE_SQL = (
    _lifecycle_sql("time_change_orders", "time", "change_order_id", "added_days")
    + " UNION ALL "
    + _lifecycle_sql("budget_change_lines", "budget", "change_order_item_id",
                     "amount_delta_primary"))

LATE_CHANGE_ACTIVITY_SQL = f"""
WITH l AS ({CHANGE_ORDER_LIFECYCLE_SQL})
SELECT source, tenant, count(*) FILTER (WHERE approved_pct > 100) AS late_rows,
  count(*) FILTER (WHERE approved_pct > 100) / greatest(count(approved_pct), 1) AS late_share,
  coalesce(sum(amount) FILTER (WHERE approved_pct > 100), 0.0) AS late_amount
FROM l GROUP BY GROUPING SETS ((source, tenant), (source))
"""

CHANGE_ORDER_COVERAGE_SQL = """
SELECT tenant, change_order_item_lifecycle_type AS lifecycle_type, count(*) AS lines,
  avg(CASE WHEN is_approved = 1 THEN 1.0 ELSE 0.0 END) AS approved_share,
  avg(CASE WHEN project_planned_start_date IS NOT NULL AND project_planned_end_date IS NOT NULL
            AND project_planned_end_date > project_planned_start_date THEN 1.0 ELSE 0.0 END)
    AS valid_envelope_share,
  avg(CASE WHEN change_order_created_on IS NOT NULL THEN 1.0 ELSE 0.0 END) AS created_share,
  avg(CASE WHEN change_order_approved_on IS NOT NULL THEN 1.0 ELSE 0.0 END) AS approved_on_share,
  sum(CAST(amount_delta_primary AS DOUBLE)) AS primary_total,
  sum(CAST(amount_delta_if_full_replacement AS DOUBLE)) AS full_total,
  quantile_cont(CAST(amount_delta_primary AS DOUBLE), 0.01) AS primary_p01,
  quantile_cont(CAST(amount_delta_primary AS DOUBLE), 0.5) AS primary_p50,
  quantile_cont(CAST(amount_delta_primary AS DOUBLE), 0.99) AS primary_p99
FROM (SELECT DISTINCT * FROM budget_change_lines) d
GROUP BY tenant, change_order_item_lifecycle_type
"""

EARLY_TIME_CHANGE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM time_change_orders),
v AS (SELECT * FROM d WHERE project_planned_start_date IS NOT NULL
        AND project_planned_end_date IS NOT NULL
        AND project_planned_end_date > project_planned_start_date
        AND project_planned_duration_days > 0),
p AS (SELECT DISTINCT tenant, project_id FROM v),
e AS (SELECT *, {_pct_band_sql('change_order_approved_on')} AS pct FROM d
      WHERE is_approved = 1 AND epoch_us(change_order_approved_on)
        <= epoch_us(project_planned_start_date)
           + round(project_planned_duration_days * 0.5 * 86400000000.0)),
a AS (SELECT tenant, project_id, count(*) AS rows, count(DISTINCT change_order_id) AS orders,
        sum(added_days) AS sum_days, avg(added_days) AS mean_days,
        quantile_cont(added_days, 0.5) AS median_days, max(added_days) AS max_days,
        min(pct) AS first_pct, max(pct) AS last_pct,
        count(*) FILTER (WHERE pct <= 0) AS band_le0,
        count(*) FILTER (WHERE pct > 0 AND pct <= 25) AS band_le25,
        count(*) FILTER (WHERE pct > 25 AND pct <= 50) AS band_le50
      FROM e GROUP BY tenant, project_id)
SELECT p.tenant, p.project_id, coalesce(rows, 0) AS rows, coalesce(orders, 0) AS orders,
  coalesce(sum_days, 0) AS sum_days, coalesce(mean_days, 0) AS mean_days,
  coalesce(median_days, 0) AS median_days, coalesce(max_days, 0) AS max_days,
  first_pct, last_pct, coalesce(band_le0, 0) AS band_le0, coalesce(band_le25, 0) AS band_le25,
  coalesce(band_le50, 0) AS band_le50
FROM p LEFT JOIN a USING (tenant, project_id)
"""


def _lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return CO.change_order_lifecycle(t.time_change_orders, t.budget_change_lines)


def change_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lifecycle(spark, data_dir).select(*LIFECYCLE_COLUMNS)


def early_time_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early time-extension features; the any/early project report is written beside them."""
    t = C.tables(spark, data_dir)
    feats = C.write_read(CO.early_time_change_features(t.time_change_orders),
                         run_dir(spark, "early_time_change") + "/features")
    CO.early_change_report(t.time_change_orders, feats).write.mode("errorifexists").parquet(
        run_dir(spark, "early_time_change_report"))
    return feats


def early_budget_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    planned = L.planned_item_value(t.item_details, t.contract_master)
    return CO.early_budget_change_features(t.budget_change_lines, planned)


def lifecycle_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.lifecycle_band_summary(_lifecycle(spark, data_dir), spark)


def late_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.late_change_activity(_lifecycle(spark, data_dir))


def change_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.change_order_coverage(C.tables(spark, data_dir).budget_change_lines)


def population_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return CO.population_mix(C.delay_labels(t), t.time_change_orders)
