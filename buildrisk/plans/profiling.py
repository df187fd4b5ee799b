"""Jobs: data-quality profiles of the ERP tables, payment rows and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.operators import keywords as KW
from buildrisk.operators import profiling as PR
from buildrisk.plans import common as C
from buildrisk.plans.labels import PAYMENT_FACTS_SQL, SCHEDULE_DELAY_LABELS_SQL
from buildrisk.sources.tables import ALL_TABLES, ENTITY_KEYS, TENANT_TABLES

PAYMENT_TABLES = ("pay_details", "item_details", "work_postings", "contract_master",
                  "pay_estimates")
LARGE_TABLES = ("pay_details", "work_postings", "item_details")

# DuckDB statements over the raw tables, used to cross-check the Spark jobs.
PAYMENT_CONSISTENCY_CHECKS_SQL = """
WITH a AS (
  SELECT 'amount_eq_qty_rate' AS rule, count(*) AS checked,
         count(*) FILTER (WHERE abs(amount - quantity * billing_rate) <= 0.01) AS passed,
         NULL::DOUBLE AS min_diff, NULL::DOUBLE AS median_diff, NULL::DOUBLE AS max_diff,
         NULL::DOUBLE AS mean_diff
  FROM pay_details WHERE amount IS NOT NULL AND quantity IS NOT NULL
   AND billing_rate IS NOT NULL),
d AS (
  SELECT 'contract_dates_ordered' AS rule, start_dt AS s, closure_dt AS e FROM contract_master
  UNION ALL SELECT 'estimate_dates_ordered', from_date, to_date FROM pay_estimates
  UNION ALL SELECT 'phase_dates_ordered', phase_start, phase_end FROM containers),
r AS (
  SELECT rule, count(*) AS checked, count(*) FILTER (WHERE e >= s) AS passed,
         min(x) AS min_diff, quantile_cont(x, 0.5) AS median_diff, max(x) AS max_diff,
         avg(x) AS mean_diff
  FROM (SELECT *, (epoch_us(e) - epoch_us(s)) / 86400000000.0 AS x FROM d
        WHERE s IS NOT NULL AND e IS NOT NULL) q GROUP BY rule)
SELECT rule, checked, passed, checked - passed AS failed, min_diff, median_diff, max_diff,
       mean_diff FROM (SELECT * FROM a UNION ALL SELECT * FROM r) u
"""

GRAIN_PROFILE_SQL = f"""
WITH f AS ({PAYMENT_FACTS_SQL}),
m AS (
  SELECT tenant, count(DISTINCT (tenant, project_id)) AS projects,
         count(DISTINCT (tenant, contract_id)) AS contracts,
         count(DISTINCT (tenant, item_id)) AS items,
         count(DISTINCT (tenant, w_posting_id)) AS postings,
         count(DISTINCT (tenant, pe_id)) AS estimates,
         CAST(sum(amount) AS DECIMAL(38, 8)) AS billed_total
  FROM f GROUP BY ROLLUP (tenant)),
i AS (SELECT tenant, item_id, count(DISTINCT pe_id) AS pe FROM f GROUP BY tenant, item_id),
p AS (SELECT tenant, quantile_cont(pe, 0.5) AS median_pe_per_item, max(pe) AS max_pe_per_item
      FROM i GROUP BY ROLLUP (tenant))
SELECT m.tenant, projects, contracts, items, postings, estimates,
       items / contracts AS items_per_contract, median_pe_per_item, max_pe_per_item,
       billed_total
FROM m JOIN p ON m.tenant IS NOT DISTINCT FROM p.tenant
"""

TENANT_RISK_SUMMARY_SQL = f"""
WITH d AS ({SCHEDULE_DELAY_LABELS_SQL})
SELECT tenant, count(*) AS projects, count(percent_delayed) AS labelled,
  CASE WHEN count(percent_delayed) > 0
       THEN count(*) FILTER (WHERE percent_delayed > 0) / count(percent_delayed) END
    AS delayed_share,
  quantile_cont(percent_delayed, 0.5) AS median_delay
FROM d GROUP BY ROLLUP (tenant)
"""

FEATURE_LABEL_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT DISTINCT p.tenant, p.project_id FROM project_main p
  JOIN contract_master c ON c.tenant = p.tenant AND c.project_id = p.project_id
  WHERE p.project_name IS NOT NULL),
l AS (SELECT tenant, project_id, risk_class FROM ({SCHEDULE_DELAY_LABELS_SQL}) x
      WHERE risk_class IS NOT NULL),
j AS (SELECT coalesce(f.tenant, l.tenant) AS tenant, f.project_id AS fp, l.project_id AS lp,
             risk_class FROM f FULL OUTER JOIN l USING (tenant, project_id)),
c AS (SELECT tenant, count(*) FILTER (WHERE fp IS NOT NULL AND lp IS NOT NULL) AS matched,
  count(*) FILTER (WHERE fp IS NOT NULL AND lp IS NULL) AS feature_only,
  count(*) FILTER (WHERE lp IS NOT NULL AND fp IS NULL) AS label_only,
  count(*) FILTER (WHERE fp IS NOT NULL AND lp IS NOT NULL AND risk_class = 0) AS matched_class0,
  count(*) FILTER (WHERE fp IS NOT NULL AND lp IS NOT NULL AND risk_class = 1) AS matched_class1,
  count(*) FILTER (WHERE fp IS NOT NULL AND lp IS NOT NULL AND risk_class = 2) AS matched_class2
FROM j GROUP BY ROLLUP (tenant))
SELECT tenant, matched, feature_only, label_only,
  CASE WHEN matched + feature_only > 0 THEN matched / (matched + feature_only) END
    AS feature_match_rate,
  CASE WHEN matched + label_only > 0 THEN matched / (matched + label_only) END
    AS label_match_rate,
  matched_class0, matched_class1, matched_class2
FROM c
"""

DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{basis}' AS basis, count(*) AS groups, "
    f"coalesce(sum(n - 1), 0) AS surplus FROM (SELECT {cols}, count(*) AS n FROM {t} "
    f"GROUP BY ALL HAVING count(*) > 1) g"
    for t in ALL_TABLES
    for basis, cols in (("row", "*"), ("key", ", ".join(ENTITY_KEYS[t]))))


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    t = C.tables(spark, data_dir)
    return {n: t.get(n) for n in names}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_profile(_tables(spark, data_dir, ALL_TABLES))


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.range_profile(_tables(spark, data_dir, PAYMENT_TABLES))


def missingness_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missingness_by_tenant(_tables(spark, data_dir, TENANT_TABLES))


def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.co_missingness(_tables(spark, data_dir, TENANT_TABLES))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.duplicate_profile(_tables(spark, data_dir, ALL_TABLES), ENTITY_KEYS)


def payment_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return PR.payment_consistency_checks(t.pay_details, t.contract_master, t.pay_estimates,
                                         t.containers)


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = C.facts(C.tables(spark, data_dir))
    return PR.grain_profile(C.materialize(facts.select(
        "tenant", "project_id", "contract_id", "item_id", "w_posting_id", "pe_id", "amount")))


def approximate_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approximate_distinct_profile(_tables(spark, data_dir, LARGE_TABLES))


def approximate_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approximate_amount_quantiles(C.tables(spark, data_dir).pay_details)


def top_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_payment_rows(C.facts(C.tables(spark, data_dir)))


def _target_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    labels = C.materialize(C.delay_labels(t))
    over = C.overrun_labels(t, labels)
    d = labels.select(F.lit("percent_delayed").alias("target"), "tenant",
                      F.col("percent_delayed").alias("value"))
    o = over.select(F.lit("percent_overrun").alias("target"), "tenant",
                    F.col("percent_overrun").alias("value"))
    return C.materialize(d.unionByName(o).where(F.col("value").isNotNull()))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.target_distribution(_target_values(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.trimmed_histogram(C.delay_labels(C.tables(spark, data_dir)), "percent_delayed")


def tenant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    labels = C.delay_labels(t)
    return PR.tenant_risk_summary(labels, C.overrun_labels(t, labels))


def feature_label_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    keys = KW.keyword_population(t.project_main, t.contract_master)
    return PR.feature_label_reconciliation(keys, C.delay_labels(t))
