"""Jobs: burn baselines, interval exposure, clusters, spend curves and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.operators import burn as B
from buildrisk.operators import burn_models as BM
from buildrisk.plans import common as C
from buildrisk.plans.labels import PAYMENT_FACTS_SQL
from buildrisk.sources.workspace import run_dir

# DuckDB statements over the raw tables, used to cross-check the Spark jobs.
BURN_ROWS_SQL = f"""
SELECT tenant, item_id, posting_date, CAST(sum(amount) AS DOUBLE) AS this_burn
FROM ({PAYMENT_FACTS_SQL}) f GROUP BY tenant, item_id, posting_date
"""

BURN_BASELINES_SQL = f"""
WITH b AS ({BURN_ROWS_SQL}),
s AS (
  SELECT *, min(posting_date) OVER w AS first_posting, max(posting_date) OVER w AS last_posting,
         count(*) OVER w AS pay_groups, sum(this_burn) OVER w AS total
  FROM b WINDOW w AS (PARTITION BY tenant, item_id)),
r AS (
  SELECT *, CAST(date_diff('day', CAST(first_posting AS DATE), CAST(last_posting AS DATE))
                 AS INTEGER) AS span_days FROM s),
q AS (
  SELECT *, span_days + 30 AS modeled_days, total / ((span_days + 30) / 30.0) AS monthly_rate,
         total / pay_groups AS group_rate FROM r)
SELECT tenant, item_id, posting_date, this_burn, first_posting, last_posting, pay_groups,
       span_days, CAST(modeled_days AS INTEGER) AS modeled_days, monthly_rate, group_rate,
       this_burn - monthly_rate AS delta_month,
       CASE WHEN monthly_rate <> 0 THEN 100.0 * (this_burn - monthly_rate) / monthly_rate END
         AS delta_month_pct,
       this_burn - group_rate AS delta_group,
       CASE WHEN group_rate <> 0 THEN 100.0 * (this_burn - group_rate) / group_rate END
         AS delta_group_pct
FROM q
"""

INTERVAL_EXPOSURE_SQL = f"""
WITH b AS ({BURN_BASELINES_SQL}),
e AS (
  SELECT *, row_number() OVER w AS seq, count(*) OVER (PARTITION BY tenant, item_id) AS n,
         lag(posting_date) OVER w AS prev
  FROM b WINDOW w AS (PARTITION BY tenant, item_id ORDER BY posting_date)),
g AS (
  SELECT *,
    CASE WHEN n > 1 THEN (seq - 1) / (n - 1.0) ELSE 0.0 END AS seq_fraction,
    CASE WHEN epoch_us(last_posting) > epoch_us(first_posting)
         THEN (epoch_us(posting_date) - epoch_us(first_posting))
              / CAST(epoch_us(last_posting) - epoch_us(first_posting) AS DOUBLE)
         ELSE 0.0 END AS time_fraction,
    CASE WHEN seq = 1 THEN 30.0
         ELSE (epoch_us(posting_date) - epoch_us(prev)) / 86400000000.0 END AS gap_days
  FROM e),
h AS (SELECT *, monthly_rate * gap_days / 30.0 AS baseline FROM g)
SELECT tenant, item_id, posting_date, CAST(seq AS INTEGER) AS seq, seq_fraction, time_fraction,
       gap_days, baseline, this_burn - baseline AS delta,
       CASE WHEN baseline <> 0 THEN 100.0 * (this_burn - baseline) / baseline END AS delta_pct,
       CASE WHEN baseline <> 0 THEN this_burn / baseline END AS ratio
FROM h
"""

POSTING_CLUSTERS_SQL = f"""
WITH b AS ({BURN_ROWS_SQL}),
p AS (
  SELECT *, lag(posting_date) OVER w AS prev
  FROM b WINDOW w AS (PARTITION BY tenant, item_id ORDER BY posting_date)),
s AS (
  SELECT *, CASE WHEN prev IS NULL
                  OR (epoch_us(posting_date) - epoch_us(prev)) / 86400000000.0 > 3 THEN 1
                 ELSE 0 END AS new_cluster FROM p),
c AS (
  SELECT *, sum(new_cluster) OVER (PARTITION BY tenant, item_id ORDER BY posting_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs
  FROM s)
SELECT tenant, item_id, CAST(cs AS INTEGER) AS cluster_seq, min(posting_date) AS cluster_start,
       max(posting_date) AS cluster_end, sum(this_burn) AS cluster_burn, count(*) AS rows
FROM c GROUP BY tenant, item_id, cs
"""

CUMULATIVE_SPEND_CURVE_SQL = f"""
WITH c AS ({POSTING_CLUSTERS_SQL}),
s AS (
  SELECT *, min(cluster_end) OVER w AS first_end, max(cluster_end) OVER w AS last_end,
         sum(cluster_burn) OVER w AS item_total_burn, count(*) OVER w AS cluster_count,
         sum(cluster_burn) OVER (PARTITION BY tenant, item_id ORDER BY cluster_seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM c WINDOW w AS (PARTITION BY tenant, item_id)),
m AS (
  SELECT *, (epoch_us(last_end) - epoch_us(first_end)) / 86400000000.0 + 30 AS item_modeled_days
  FROM s)
SELECT tenant, item_id,
       CASE WHEN ('0x' || substr(md5(CAST(item_id AS VARCHAR)), 1, 8))::UBIGINT % 5 = 0
            THEN 'test' ELSE 'train' END AS train_split,
       cluster_seq, CAST(cluster_count AS INTEGER) AS cluster_count,
       least(greatest(((epoch_us(cluster_end) - epoch_us(first_end)) / 86400000000.0 + 30)
                      / item_modeled_days, 0.0), 1.0) AS elapsed_pct,
       CASE WHEN abs(item_total_burn) > 1e-9 THEN running / item_total_burn END
         AS cumulative_burn_pct,
       cluster_burn, item_total_burn, item_modeled_days
FROM m
"""

TRAILING_BURN_SQL = f"""
WITH c AS ({POSTING_CLUSTERS_SQL})
SELECT a.tenant, a.item_id, a.cluster_seq, a.cluster_end, sum(b.cluster_burn) AS trailing_30
FROM c a JOIN c b ON a.tenant = b.tenant AND a.item_id = b.item_id
 AND b.cluster_end <= a.cluster_end AND b.cluster_end >= a.cluster_end - INTERVAL 30 DAY
GROUP BY a.tenant, a.item_id, a.cluster_seq, a.cluster_end
"""

ELIGIBLE_BURN_SERIES_SQL = f"""
SELECT tenant, item_id, sum(this_burn) AS total, any_value(pay_groups) AS pay_groups,
       any_value(modeled_days) AS modeled_days, any_value(monthly_rate) AS monthly_rate
FROM ({BURN_BASELINES_SQL}) b GROUP BY tenant, item_id
HAVING sum(this_burn) > 500000 AND any_value(pay_groups) > 6
"""

GAP_REGIME_SUMMARY_SQL = f"""
WITH e AS ({INTERVAL_EXPOSURE_SQL}),
r AS (
  SELECT *, CASE WHEN seq = 1 THEN 'first' WHEN gap_days <= 0.5 THEN 'le_0.5'
                 WHEN gap_days <= 3 THEN 'le_3' WHEN gap_days <= 14 THEN 'le_14'
                 WHEN gap_days <= 20 THEN 'le_20' WHEN gap_days <= 45 THEN 'le_45'
                 WHEN gap_days <= 59 THEN 'le_59' ELSE 'gt_59' END AS regime FROM e)
SELECT regime, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT (tenant, item_id)) AS series,
       quantile_cont(gap_days, 0.5) AS median_gap, quantile_cont(gap_days, 0.95) AS p95_gap,
       quantile_cont(delta_pct, 0.5) AS median_delta_pct,
       CASE WHEN count(delta_pct) > 0 THEN count(*) FILTER (WHERE delta_pct BETWEEN -25 AND 25)
            / count(delta_pct) END AS within_25_share,
       CASE WHEN count(delta_pct) > 0 THEN count(*) FILTER (WHERE delta_pct > 100)
            / count(delta_pct) END AS above_100_share,
       CASE WHEN count(delta_pct) > 0 THEN count(*) FILTER (WHERE delta_pct < -100)
            / count(delta_pct) END AS below_minus_100_share
FROM r GROUP BY regime
"""

BURN_SHAPE_SUMMARY_SQL = f"""
WITH e AS ({INTERVAL_EXPOSURE_SQL}), b AS ({BURN_ROWS_SQL}),
r AS (
  SELECT e.*, b.this_burn,
    CASE WHEN seq_fraction <= 0.05 THEN 'le_0.05' WHEN seq_fraction <= 0.1 THEN 'le_0.1'
         WHEN seq_fraction <= 0.2 THEN 'le_0.2' WHEN seq_fraction <= 0.3 THEN 'le_0.3'
         WHEN seq_fraction <= 0.4 THEN 'le_0.4' WHEN seq_fraction <= 0.5 THEN 'le_0.5'
         WHEN seq_fraction <= 0.6 THEN 'le_0.6' WHEN seq_fraction <= 0.7 THEN 'le_0.7'
         WHEN seq_fraction <= 0.8 THEN 'le_0.8' WHEN seq_fraction <= 0.9 THEN 'le_0.9'
         WHEN seq_fraction <= 0.95 THEN 'le_0.95' ELSE 'gt_0.95' END AS band
  FROM e JOIN b USING (tenant, item_id, posting_date) WHERE ratio IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY ratio) - 1 AS k,
             count(*) OVER (PARTITION BY band) AS n FROM r)
SELECT band, count(*) AS rows,
  max(ratio) FILTER (WHERE k = floor((n - 1) * 0.1)) AS q10,
  max(ratio) FILTER (WHERE k = floor((n - 1) * 0.25)) AS q25,
  max(ratio) FILTER (WHERE k = floor((n - 1) * 0.5)) AS q50,
  max(ratio) FILTER (WHERE k = floor((n - 1) * 0.75)) AS q75,
  max(ratio) FILTER (WHERE k = floor((n - 1) * 0.9)) AS q90,
  sum(this_burn) AS total_burn, avg(CASE WHEN this_burn < 0 THEN 1.0 ELSE 0.0 END)
    AS negative_share
FROM o GROUP BY band
"""


def _burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burn rows (payment facts summed per item and posting time), saved once per job:
    every later step ranks or re-reads them, and they are far smaller than the facts."""
    return C.materialize(B.burn_rows(C.facts(C.tables(spark, data_dir))))


def _baselines(spark, data_dir) -> DataFrame:
    return B.burn_baselines(_burn(spark, data_dir))


def _exposure(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the interval exposure, saved because summaries read them several times."""
    return C.materialize(B.interval_exposure(_baselines(spark, data_dir)).select(*columns))


def _clusters(spark, data_dir) -> DataFrame:
    return B.posting_clusters(_burn(spark, data_dir))


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cumulative_spend_curve(_clusters(spark, data_dir))


EXPOSURE_COLUMNS = ("tenant", "item_id", "posting_date", "seq", "seq_fraction", "time_fraction",
                    "gap_days", "baseline", "delta", "delta_pct", "ratio")


def burn_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baselines(spark, data_dir)


def interval_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.interval_exposure(_baselines(spark, data_dir)).select(*EXPOSURE_COLUMNS)


def gap_regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.gap_regime_summary(_exposure(spark, data_dir, *B.SERIES, "seq", "gap_days", "delta_pct"))


def posting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(spark, data_dir)


def cumulative_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_points(spark, data_dir)


def trailing_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.trailing_burn(_clusters(spark, data_dir))


def curve_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.curve_quality_profile(curve_points(spark, data_dir))


def curve_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.curve_archetypes(curve_points(spark, data_dir))


def burn_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series reconciliation; the one-row summary is written beside it."""
    base = _baselines(spark, data_dir)
    recon = C.write_read(B.burn_reconciliation(base, B.interval_exposure(base)),
                         run_dir(spark, "burn_reconciliation") + "/series")
    out = run_dir(spark, "burn_reconciliation_summary")
    B.reconciliation_summary(recon).write.mode("errorifexists").parquet(out)
    return recon


def burn_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.burn_volatility(_baselines(spark, data_dir))


def burn_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.burn_shape_summary(_exposure(spark, data_dir, "seq_fraction", "ratio", "this_burn"))


def eligible_burn_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.eligible_burn_series(_baselines(spark, data_dir))


def _ratio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.materialize(BM.ratio_rows(B.interval_exposure(_baselines(spark, data_dir))))


def burn_ratio_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out errors of eight payment predictors built from the monthly burn rate."""
    return BM.burn_ratio_models(_ratio_rows(spark, data_dir))


def burn_mixture_fit(spark: SparkSession, data_dir: str, min_points: int = 50) -> DataFrame:
    """Mixture weights of negative, zero and positive payment ratios, and five zero-location
    laws fitted to positive ratios and to negative magnitudes, overall and per gap regime,
    ranked by AIC within each (regime, component)."""
    rows = B.interval_exposure(_baselines(spark, data_dir)).where(F.col("monthly_rate") != 0)
    r = C.materialize(rows.select(
        B.gap_regime(rows).alias("regime"),
        F.try_divide(F.col("this_burn"), F.col("monthly_rate")).alias("ratio")))
    both = r.unionByName(r.withColumn("regime", F.lit("all")))
    weights = both.groupBy("regime").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ratio") < 0).alias("neg"),
        F.count_if(F.col("ratio") == 0).alias("zero"),
        F.count_if(F.col("ratio") > 0).alias("pos"))
    values = both.select(
        F.concat_ws("|", "regime", F.when(F.col("ratio") > 0, "positive")
                    .otherwise("negative")).alias("group_name"),
        F.abs("ratio").alias("x")).where(F.col("x") > 0)
    fits = BM.ratio_distribution_fits(values, min_points)
    schema = ("group_name string, distribution string, points bigint, params array<double>, "
              "log_likelihood double, aic double, ks double, log_quantile_rmse double, "
              "aic_rank int")
    f = spark.createDataFrame(fits, schema)
    parts = F.split("group_name", r"\|")
    f = f.select(parts[0].alias("regime"), parts[1].alias("component"), "distribution",
                 "points", "params", "log_likelihood", "aic", "aic_rank", "ks",
                 "log_quantile_rmse")
    w = weights.select("regime", F.inline(F.array(
        F.struct(F.lit("negative").alias("component"), (F.col("neg") / F.col("n")).alias("weight")),
        F.struct(F.lit("zero").alias("component"), (F.col("zero") / F.col("n")).alias("weight")),
        F.struct(F.lit("positive").alias("component"), (F.col("pos") / F.col("n")).alias("weight")))))
    return w.join(f, ["regime", "component"], "left").select(
        "regime", "component", "weight", "distribution", "points", "params", "log_likelihood",
        "aic", "aic_rank", "ks", "log_quantile_rmse")


def mixture_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gap regime, quantiles of the positive payment ratios beside those of the best-fitting law."""
    exposure = B.interval_exposure(_baselines(spark, data_dir))
    return BM.best_fit_quantiles(exposure.select(B.gap_regime(exposure).alias("group_name"), F.col("ratio").alias("x"))) \
        .withColumnRenamed("group_name", "regime")
