"""Jobs: what projects have spent, and what is left of the payments at each step of the burn jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.operators import spend as SP
from buildrisk.plans import common as C
from buildrisk.plans import features as FP
from buildrisk.plans.labels import PAYMENT_FACTS_SQL

COMPLETED_BY = datetime(2026, 7, 1)
POSITION_AS_OF = datetime(2022, 1, 1)

PROJECT_SPEND_CURVE_SQL = f"""
WITH b AS (
  SELECT tenant, project_id, posting_date, CAST(sum(amount) AS DOUBLE) AS burn
  FROM ({PAYMENT_FACTS_SQL}) f GROUP BY ALL),
g AS (
  SELECT *, CASE WHEN posting_date <= lag(posting_date) OVER w + INTERVAL 3 DAY THEN 0 ELSE 1 END AS starts
  FROM b WINDOW w AS (PARTITION BY tenant, project_id ORDER BY posting_date)),
n AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY tenant, project_id ORDER BY posting_date) AS INTEGER) AS cluster_seq
  FROM g),
c AS (
  SELECT tenant, project_id, cluster_seq, max(posting_date) AS cluster_end, sum(burn) AS cluster_burn
  FROM n GROUP BY ALL),
t AS (
  SELECT *, CAST(count(*) OVER p AS INTEGER) AS cluster_count, sum(cluster_burn) OVER p AS total_burn,
         sum(cluster_burn) OVER (PARTITION BY tenant, project_id ORDER BY cluster_seq) AS paid,
         epoch(cluster_end - min(cluster_end) OVER p) / 86400.0 + 30 AS elapsed,
         epoch(max(cluster_end) OVER p - min(cluster_end) OVER p) / 86400.0 + 30 AS modeled_days
  FROM c WINDOW p AS (PARTITION BY tenant, project_id))
SELECT tenant, project_id, cluster_seq, cluster_end, cluster_burn, cluster_count, total_burn, modeled_days,
  elapsed / modeled_days AS elapsed_pct,
  CASE WHEN abs(total_burn) > 1e-9 THEN paid / total_burn END AS cumulative_burn_pct,
  CASE WHEN modeled_days <= 60 THEN 'le_60' WHEN modeled_days <= 180 THEN 'le_180'
       WHEN modeled_days <= 365 THEN 'le_365' WHEN modeled_days <= 730 THEN 'le_730' ELSE 'gt_730' END AS duration_band,
  CASE WHEN cluster_count <= 1 THEN 'le_1' WHEN cluster_count <= 2 THEN 'le_2' WHEN cluster_count <= 3 THEN 'le_3'
       WHEN cluster_count <= 6 THEN 'le_6' WHEN cluster_count <= 12 THEN 'le_12'
       WHEN cluster_count <= 24 THEN 'le_24' ELSE 'gt_24' END AS count_band,
  CASE WHEN total_burn <= 100000 THEN 'le_100000' WHEN total_burn <= 500000 THEN 'le_500000'
       WHEN total_burn <= 1000000 THEN 'le_1000000' WHEN total_burn <= 5000000 THEN 'le_5000000'
       WHEN total_burn <= 25000000 THEN 'le_25000000' ELSE 'gt_25000000' END AS size_band
FROM t
"""

BURN_STAGE_FUNNEL_SQL = f"""
WITH f AS ({PAYMENT_FACTS_SQL}),
done AS (SELECT * FROM f WHERE contract_closure < TIMESTAMP '2026-07-01'),
b AS (SELECT tenant, item_id, posting_date, sum(amount) AS burn FROM done GROUP BY ALL),
e AS (SELECT * FROM b WINDOW p AS (PARTITION BY tenant, item_id)
      QUALIFY sum(burn) OVER p > 500000 AND count(*) OVER p > 6),
c AS (SELECT *, posting_date > lag(posting_date) OVER (PARTITION BY tenant, item_id ORDER BY posting_date)
                + INTERVAL 3 DAY AS late FROM e),
s AS (
  SELECT tenant, 1 AS stage, count(*) AS n, count(DISTINCT work_item_id) AS items FROM pay_details GROUP BY tenant
  UNION ALL SELECT tenant, 2, count(*), count(DISTINCT item_id) FROM f GROUP BY tenant
  UNION ALL SELECT tenant, 3, count(*), count(DISTINCT item_id) FROM done GROUP BY tenant
  UNION ALL SELECT tenant, 4, count(*), count(DISTINCT item_id) FROM b GROUP BY tenant
  UNION ALL SELECT tenant, 5, count(*), count(DISTINCT item_id) FROM e GROUP BY tenant
  UNION ALL SELECT tenant, 6, count(*) FILTER (WHERE coalesce(late, true)), count(DISTINCT item_id)
  FROM c GROUP BY tenant),
names(stage, stage_name) AS (VALUES (1, 'details'), (2, 'valid'), (3, 'completed'), (4, 'burn_rows'),
                                    (5, 'eligible'), (6, 'clusters')),
tenants AS (SELECT tenant FROM project_main UNION SELECT tenant FROM pay_details)
SELECT tenant, stage, stage_name, coalesce(n, 0) AS rows, coalesce(items, 0) AS items
FROM tenants CROSS JOIN names LEFT JOIN s USING (tenant, stage)
"""

CURRENT_SPEND_POSITION_SQL = f"""
WITH p AS (
  SELECT tenant, project_id, planned_start, planned_end, signed_value
  FROM ({FP.SCHEDULE_FEATURES_SQL}) s JOIN ({FP.PLANNED_VALUE_FEATURES_SQL}) v USING (tenant, project_id)
  WHERE signed_value > 0 AND planned_start < planned_end),
f AS (SELECT * FROM ({PAYMENT_FACTS_SQL}) f WHERE posting_date < TIMESTAMP '2022-01-01'),
shares AS (
  SELECT tenant, project_id, k,
    greatest(0, least(1, coalesce(sum(amount) FILTER (
      WHERE 20 * (epoch_us(posting_date) - epoch_us(planned_start))
            <= k * (epoch_us(planned_end) - epoch_us(planned_start))), 0)::DOUBLE
      / any_value(signed_value)::DOUBLE)) AS share
  FROM p JOIN f USING (tenant, project_id), range(21) r(k)
  WHERE planned_end <= TIMESTAMP '2022-01-01' GROUP BY ALL),
m AS (SELECT k, quantile_cont(share, 0.5) AS y FROM shares GROUP BY k),
now AS (
  SELECT tenant, project_id, any_value(signed_value)::DOUBLE AS value,
    any_value((epoch_us(TIMESTAMP '2022-01-01') - epoch_us(planned_start))::DOUBLE
              / (epoch_us(planned_end) - epoch_us(planned_start))) AS elapsed_share,
    coalesce(sum(amount), 0) AS spent
  FROM p LEFT JOIN f USING (tenant, project_id)
  WHERE planned_start < TIMESTAMP '2022-01-01' AND planned_end > TIMESTAMP '2022-01-01' GROUP BY ALL),
x AS (
  SELECT now.*, spent::DOUBLE / value AS spent_share,
         a.y + (elapsed_share * 20 - a.k) * (b.y - a.y) AS expected_share
  FROM now LEFT JOIN m a ON a.k = floor(elapsed_share * 20) LEFT JOIN m b ON b.k = a.k + 1),
d AS (SELECT *, greatest(0, least(1, spent_share)) - expected_share AS difference FROM x)
SELECT tenant, project_id, elapsed_share, spent, spent_share, expected_share, difference,
  CASE WHEN difference > .15 THEN 'fast' WHEN difference < -.15 THEN 'slow'
       WHEN difference IS NOT NULL THEN 'normal' END AS position
FROM d
"""


def burn_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, how many payment rows and items are left after each step towards clusters."""
    t = C.tables(spark, data_dir)
    done = F.col("contract_closure") < F.lit(COMPLETED_BY).cast("timestamp_ntz")
    per_time = C.materialize(C.facts(t).groupBy("tenant", "item_id", "posting_date").agg(
        F.count(F.lit(1)).alias("valid"), F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("amount"))).alias("amount")))
    return SP.stage_funnel(t.project_main, t.pay_details, per_time)


def project_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a project's spend grew over its modelled duration."""
    return SP.project_spend_curve(C.facts(C.tables(spark, data_dir)))


def current_spend_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects under way that have paid more or less than finished projects had at that point."""
    paid = C.materialize(C.facts(C.tables(spark, data_dir)).groupBy(*SP.PROJECT, "posting_date")
                         .agg(F.sum("amount").alias("amount")))
    planned = FP.schedule_features(spark, data_dir).select(*SP.PROJECT, "planned_start", "planned_end") \
        .join(FP.planned_value_features(spark, data_dir).select(*SP.PROJECT, "signed_value"), SP.PROJECT)
    return SP.spend_position(C.materialize(planned), paid, POSITION_AS_OF)
