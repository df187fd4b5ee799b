"""Jobs: setup-time features, keyword features and the container tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildrisk.operators import containers as CT
from buildrisk.operators import features as FE
from buildrisk.operators import keywords as KW
from buildrisk.plans import common as C
from buildrisk.sources.tables import Tables
from buildrisk.sources.workspace import run_dir

# DuckDB statements over the raw tables, used to cross-check the Spark jobs.
NAMED_PROJECTS_SQL = """
SELECT DISTINCT tenant, project_id FROM project_main WHERE project_name IS NOT NULL
"""

SETUP_ITEMS_SQL = f"""
SELECT i.*, c.project_id, CAST(i.unit_price * i.contract_quantity AS DOUBLE) AS value
FROM (SELECT DISTINCT ON (tenant, item_id) * FROM item_details WHERE module_id = 'CONTMGT') i
JOIN (SELECT DISTINCT tenant, contract_id, project_id FROM contract_master) c
  ON c.tenant = i.tenant AND c.contract_id = i.parent_instance_id
JOIN ({NAMED_PROJECTS_SQL}) p ON p.tenant = c.tenant AND p.project_id = c.project_id
"""

SCHEDULE_FEATURES_SQL = f"""
WITH c AS (
  SELECT c.*, date_diff('day', CAST(start_dt AS DATE), CAST(closure_dt AS DATE)) AS d
  FROM (SELECT DISTINCT ON (tenant, contract_id) * FROM contract_master) c
  JOIN ({NAMED_PROJECTS_SQL}) p USING (tenant, project_id)),
v AS (SELECT *, start_dt IS NOT NULL AND closure_dt IS NOT NULL AND d > 0 AS ok FROM c),
a AS (
  SELECT tenant, project_id, min(start_dt) AS planned_start, max(closure_dt) AS planned_end,
         count(*) FILTER (WHERE ok) AS valid_contracts, count(*) AS n,
         quantile_cont(CASE WHEN ok THEN d END, 0.5) AS median_contract_days,
         CAST(max(CASE WHEN ok THEN d END) AS INTEGER) AS max_contract_days,
         stddev_samp(CASE WHEN ok THEN d END) AS stddev_contract_days
  FROM v GROUP BY tenant, project_id)
SELECT tenant, project_id, planned_start, planned_end,
  CAST(date_diff('day', CAST(planned_start AS DATE), CAST(planned_end AS DATE)) AS INTEGER)
    AS planned_days,
  CASE WHEN planned_start IS NOT NULL AND planned_end IS NOT NULL THEN
    ln(1 + greatest(date_diff('day', CAST(planned_start AS DATE), CAST(planned_end AS DATE)), 0))
    END AS log_planned_days,
  month(planned_start) AS start_month, quarter(planned_start) AS start_quarter,
  month(planned_end) AS end_month, quarter(planned_end) AS end_quarter,
  valid_contracts, n - valid_contracts AS invalid_contracts,
  (n - valid_contracts) / n AS invalid_share, median_contract_days, max_contract_days,
  stddev_contract_days
FROM a
"""

PLANNED_VALUE_FEATURES_SQL = f"""
WITH s AS ({SETUP_ITEMS_SQL}),
a AS (
  SELECT tenant, project_id, sum(value) AS signed_value, sum(abs(value)) AS abs_value,
         sum(value * value) AS sq, max(abs(value)) AS maxabs,
         count(DISTINCT parent_instance_id) AS contracts, count(*) AS items,
         max(value) AS max_value, avg(value) AS mean_value,
         quantile_cont(value, 0.5) AS median_value, stddev_samp(value) AS stddev_value,
         avg(CASE WHEN value < 0 THEN 1.0 ELSE 0.0 END) AS negative_share,
         avg(CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
  FROM s GROUP BY tenant, project_id),
d AS ({SCHEDULE_FEATURES_SQL})
SELECT a.tenant, a.project_id, signed_value, abs_value, ln(1 + abs_value) AS log_abs_value,
  CASE WHEN planned_days > 0 THEN signed_value / planned_days END AS value_per_day,
  CASE WHEN planned_days > 0 THEN signed_value / (planned_days / 30.0) END AS value_per_month,
  signed_value / contracts AS value_per_contract, signed_value / items AS value_per_item,
  max_value, mean_value, median_value, stddev_value, negative_share, zero_share,
  CASE WHEN abs_value <> 0 THEN sq / (abs_value * abs_value) END AS herfindahl,
  CASE WHEN abs_value <> 0 THEN maxabs / abs_value END AS largest_share
FROM a LEFT JOIN d USING (tenant, project_id)
"""

PRICE_QUANTITY_FEATURES_SQL = f"""
SELECT tenant, project_id,
  max(CAST(unit_price AS DOUBLE)) AS price_max,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS price_median,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.9) AS price_p90,
  stddev_samp(CAST(unit_price AS DOUBLE)) AS price_stddev,
  max(CAST(contract_quantity AS DOUBLE)) AS qty_max,
  quantile_cont(CAST(contract_quantity AS DOUBLE), 0.5) AS qty_median,
  quantile_cont(CAST(contract_quantity AS DOUBLE), 0.9) AS qty_p90,
  stddev_samp(CAST(contract_quantity AS DOUBLE)) AS qty_stddev
FROM ({SETUP_ITEMS_SQL}) s GROUP BY tenant, project_id
"""

SCOPE_FEATURES_SQL = f"""
WITH s AS ({SETUP_ITEMS_SQL}),
k AS (
  SELECT *, regexp_replace(standard_item_no, '[^A-Za-z0-9]', '', 'g') AS cleaned FROM s),
a AS (
  SELECT tenant, project_id, count(DISTINCT parent_instance_id) AS contracts,
         count(DISTINCT item_id) AS items, count(DISTINCT container_id) AS containers,
         count(DISTINCT CASE WHEN length(cleaned) > 0 THEN substr(cleaned, 1, 3) END) AS prefix3,
         count(DISTINCT CASE WHEN length(cleaned) > 0 THEN substr(cleaned, 1, 5) END) AS prefix5
  FROM k GROUP BY tenant, project_id),
m AS (
  SELECT s.tenant, s.project_id, count(DISTINCT po.po_id) AS commitments
  FROM (SELECT DISTINCT tenant, project_id, parent_instance_id FROM s) s
  JOIN commitments po ON po.tenant = s.tenant AND po.po_type = 'CONTMGT'
   AND po.po_type_instance_id = s.parent_instance_id
  GROUP BY s.tenant, s.project_id)
SELECT a.tenant, a.project_id, contracts, items, containers, coalesce(commitments, 0)
  AS commitments, prefix3, prefix5, items / contracts AS items_per_contract,
  CASE WHEN containers > 0 THEN items / containers END AS items_per_container,
  ln(1 + items) AS log_items
FROM a LEFT JOIN m USING (tenant, project_id)
"""


def _setup(t: Tables) -> DataFrame:
    return FE.setup_items(t.project_main, t.contract_master, t.item_details)


def feature_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = C.tables(spark, data_dir)
    return FE.setup_feature_tables(t.project_main, t.contract_master, t.item_details,
                                   t.commitments)


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return FE.schedule_features(t.project_main, t.contract_master)


def scope_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return FE.scope_features(_setup(t), t.commitments)


def planned_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return FE.planned_value_features(_setup(t), FE.schedule_features(t.project_main,
                                                                     t.contract_master))


def price_quantity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.price_quantity_features(_setup(C.tables(spark, data_dir)))


def budget_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    return FE.budget_link_features(_setup(t), t.item_details)


def vocabulary(t: Tables):
    """(vocabulary, funnel, project tokens, contract tokens, item tokens, setup items)."""
    setup = _setup(t)
    pt = KW.project_tokens(t.project_main, t.contract_master)
    ct = KW.contract_tokens(t.project_main, t.contract_master)
    it = KW.item_tokens(setup)
    vocab, funnel = KW.keyword_vocabulary(KW.family_usage(pt, ct, it))
    return vocab, funnel, pt, ct, it, setup


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept keywords per family; the funnel counts are written beside them."""
    vocab, funnel, *_ = vocabulary(C.tables(spark, data_dir))
    out = run_dir(spark, "keyword_vocabulary")
    kept = C.write_read(vocab, f"{out}/vocabulary")
    funnel.write.mode("errorifexists").parquet(f"{out}/funnel")
    return kept


def project_keywords(t: Tables) -> DataFrame:
    vocab, _, pt, *_ = vocabulary(t)
    return KW.project_keyword_counts(pt, vocab)


def project_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_keywords(C.tables(spark, data_dir))


def contract_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    vocab, _, _, ct, _, _ = vocabulary(t)
    return KW.contract_keyword_features(ct, t.contract_master, t.project_main, vocab)


def item_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = C.tables(spark, data_dir)
    vocab, _, _, _, it, setup = vocabulary(t)
    return KW.item_keyword_features(it, setup, vocab)


def container_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.container_paths(C.tables(spark, data_dir).containers)
