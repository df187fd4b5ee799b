"""Jobs: payment facts, quarantine, delay and overrun labels and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.operators import labels as L
from buildrisk.operators import payments as P
from buildrisk.plans import common as C
from buildrisk.sources.workspace import run_dir

# DuckDB statements over the raw tables, used to cross-check the Spark jobs.
PAYMENT_FACTS_SQL = """
SELECT i.tenant, c.project_id, c.contract_id, i.item_id, w.w_posting_id, d.pe_id,
       c.start_dt AS contract_start, c.closure_dt AS contract_closure, w.posting_date,
       CAST(i.unit_price * d.quantity AS DECIMAL(37, 8)) AS amount
FROM item_details i
JOIN contract_master c ON c.tenant = i.tenant AND c.contract_id = i.parent_instance_id
JOIN project_main p ON p.tenant = c.tenant AND p.project_id = c.project_id
JOIN commitments po ON po.tenant = c.tenant AND po.po_type = 'CONTMGT'
     AND po.po_type_instance_id = c.contract_id
JOIN work_postings w ON w.tenant = i.tenant AND w.pay_item_id = i.item_id
     AND w.po_id = po.po_id AND w.reference_posting_type = 'ITMPOST'
JOIN pay_details d ON d.tenant = w.tenant AND d.work_posting_id = w.w_posting_id
     AND d.work_item_id = i.item_id
JOIN pay_estimates e ON e.tenant = d.tenant AND e.pe_id = d.pe_id
WHERE i.module_id = 'CONTMGT' AND p.project_name IS NOT NULL AND w.status IS NOT NULL
  AND e.status IS NOT NULL AND w.posting_date IS NOT NULL
"""

SCHEDULE_DELAY_LABELS_SQL = f"""
WITH f AS ({PAYMENT_FACTS_SQL}),
a AS (
  SELECT tenant, project_id, min(contract_start) AS planned_start,
         max(contract_closure) AS planned_end, min(posting_date) AS first_posting,
         max(posting_date) AS last_posting, CAST(sum(amount) AS DECIMAL(38, 8)) AS posted_amount,
         count(*) AS detail_rows, count(DISTINCT posting_date) AS pay_dates
  FROM f GROUP BY tenant, project_id),
b AS (
  SELECT *,
    CAST(date_diff('day', CAST(planned_start AS DATE), CAST(planned_end AS DATE)) AS INTEGER)
      AS planned_days,
    CAST(date_diff('day', CAST(first_posting AS DATE), CAST(last_posting AS DATE)) + 30
      AS INTEGER) AS actual_days
  FROM a),
c AS (
  SELECT *, CASE WHEN planned_start IS NOT NULL AND planned_end IS NOT NULL
                  AND planned_days > 0 AND first_posting IS NOT NULL
             THEN 100.0::DOUBLE * actual_days / planned_days - 100.0 END AS percent_delayed
  FROM b)
SELECT tenant, project_id, planned_start, planned_end, first_posting, last_posting,
       planned_days, actual_days, percent_delayed,
       CAST(CASE WHEN percent_delayed IS NULL THEN NULL WHEN percent_delayed <= 0 THEN 0
                 WHEN percent_delayed <= 25 THEN 1 ELSE 2 END AS INTEGER) AS risk_class,
       CASE WHEN planned_start IS NULL THEN 'missing_planned_start'
            WHEN planned_end IS NULL THEN 'missing_planned_end'
            WHEN planned_days <= 0 THEN 'nonpositive_planned_duration'
            WHEN first_posting IS NULL THEN 'missing_valid_posting_date'
            WHEN last_posting < first_posting THEN 'actual_end_before_actual_start'
            WHEN percent_delayed IS NULL THEN 'invalid_percent_delayed' END AS exclusion_reason,
       posted_amount, detail_rows, pay_dates
FROM c
"""

DELAY_CLASS_COUNTS_SQL = f"""
SELECT tenant, risk_class, count(*) AS projects, avg(percent_delayed) AS mean_percent_delayed
FROM ({SCHEDULE_DELAY_LABELS_SQL}) l
WHERE risk_class IS NOT NULL
GROUP BY tenant, risk_class
"""

PLANNED_VALUE_SQL = """
SELECT c.tenant, c.project_id, sum(i.unit_price * i.contract_quantity) AS planned_value
FROM (SELECT DISTINCT ON (tenant, item_id) tenant, item_id, parent_instance_id,
             unit_price, contract_quantity
      FROM item_details WHERE module_id = 'CONTMGT') i
JOIN (SELECT DISTINCT tenant, contract_id, project_id FROM contract_master) c
  ON c.tenant = i.tenant AND c.contract_id = i.parent_instance_id
GROUP BY c.tenant, c.project_id
"""

BUDGET_OVERRUN_LABELS_SQL = f"""
WITH l AS ({SCHEDULE_DELAY_LABELS_SQL}), v AS ({PLANNED_VALUE_SQL}),
j AS (
  SELECT l.tenant, l.project_id, CAST(v.planned_value AS DECIMAL(38, 8)) AS planned_value,
         l.posted_amount,
         CASE WHEN v.planned_value > 0 AND l.posted_amount IS NOT NULL
              THEN 100.0::DOUBLE * CAST(l.posted_amount AS DOUBLE)
                   / CAST(v.planned_value AS DOUBLE) - 100.0 END AS percent_overrun
  FROM l LEFT JOIN v ON v.tenant = l.tenant AND v.project_id = l.project_id)
SELECT tenant, project_id, planned_value, posted_amount, percent_overrun,
       CAST(CASE WHEN percent_overrun IS NULL THEN NULL WHEN percent_overrun <= 0 THEN 0
                 WHEN percent_overrun <= 25 THEN 1 ELSE 2 END AS INTEGER) AS overrun_class,
       CASE WHEN percent_overrun IS NULL THEN NULL ELSE percent_overrun > 0 END AS overrun_flag
FROM j
"""


def payment_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build valid paid-work rows and persist them as a table partitioned by tenant.

    The returned DataFrame reads the written table, so later actions do not
    repeat the six joins.
    """
    out = run_dir(spark, "payment_facts")
    return C.write_read(C.facts(C.tables(spark, data_dir)), out, partition_by="tenant")


def payment_fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every pay-detail row; valid and quarantined rows go to two tables."""
    t = C.tables(spark, data_dir)
    rows = P.payment_quarantine(t.project_main, t.contract_master, t.item_details,
                                t.work_postings, t.pay_details, t.pay_estimates)
    out = run_dir(spark, "payment_quarantine")
    staged = C.write_read(rows, f"{out}/all")
    valid = C.write_read(staged.where(F.col("reason").isNull()), f"{out}/valid")
    held = C.write_read(staged.where(F.col("reason").isNotNull()), f"{out}/quarantined")
    return valid.unionByName(held)


def schedule_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay labels of every paid project; labelled and excluded rows are written apart.

    Also writes the label profile (class and reason counts, percent spread)
    next to the two tables.
    """
    labels = C.delay_labels(C.tables(spark, data_dir))
    out = run_dir(spark, "delay_labels")
    staged = C.write_read(labels, f"{out}/all")
    kept = C.write_read(staged.where(F.col("risk_class").isNotNull()), f"{out}/labels")
    excluded = C.write_read(staged.where(F.col("risk_class").isNull()), f"{out}/exclusions")
    result = kept.unionByName(excluded)
    L.label_profile(result).write.mode("errorifexists").parquet(f"{out}/profile")
    return result


def label_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_profile(C.delay_labels(C.tables(spark, data_dir)))


def delay_class_counts_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.delay_class_counts(C.delay_labels(C.tables(spark, data_dir)))


def budget_overrun_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.overrun_labels(C.tables(spark, data_dir))
