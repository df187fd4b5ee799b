import pytest
from pyspark.sql import functions as F

from buildrisk.operators import burn as B
from buildrisk.plans import burn as jobs
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.burn_baselines, jobs.BURN_BASELINES_SQL),
    (jobs.interval_exposure, jobs.INTERVAL_EXPOSURE_SQL),
    (jobs.posting_clusters, jobs.POSTING_CLUSTERS_SQL),
    (jobs.cumulative_spend_curve, jobs.CUMULATIVE_SPEND_CURVE_SQL),
    (jobs.trailing_burn, jobs.TRAILING_BURN_SQL),
    (jobs.eligible_burn_series, jobs.ELIGIBLE_BURN_SERIES_SQL),
    (jobs.gap_regime_summary, jobs.GAP_REGIME_SUMMARY_SQL),
    (jobs.burn_shape_summary, jobs.BURN_SHAPE_SUMMARY_SQL),
])
def test_burn_jobs_match_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql, rel=1e-7, abs_=1e-6)


@pytest.fixture()
def example_burn(spark):
    # Days 0, 3, 6 and 30 with amounts 10, 20, 30 and 40.
    rows = [("T", 7, d, a) for d, a in [(0, 10.0), (3, 20.0), (6, 30.0), (30, 40.0)]]
    df = spark.createDataFrame(rows, "tenant string, item_id long, d int, this_burn double")
    return df.select("tenant", "item_id",
                     F.timestamp_add("DAY", F.col("d"), F.lit("2021-03-01").cast("timestamp_ntz"))
                     .alias("posting_date"), "this_burn")


def test_example_baselines_and_allocations(example_burn):
    base = B.burn_baselines(example_burn)
    assert {r.monthly_rate for r in base.collect()} == {50.0}
    exp = B.interval_exposure(base).orderBy("seq").collect()
    assert [round(r.baseline, 9) for r in exp] == [50.0, 5.0, 5.0, 40.0]


def test_example_clusters_curve_trailing(example_burn):
    clusters = B.posting_clusters(example_burn)
    assert [r.cluster_burn for r in clusters.orderBy("cluster_seq").collect()] == [60.0, 40.0]
    curve = B.cumulative_spend_curve(clusters).orderBy("cluster_seq").collect()
    assert [(round(r.elapsed_pct, 12), round(r.cumulative_burn_pct, 12)) for r in curve] == [
        (round(30 / 54, 12), 0.6), (1.0, 1.0)]
    trail = B.trailing_burn(clusters).orderBy("cluster_seq").collect()
    assert [r.trailing_30 for r in trail] == [60.0, 100.0]


def test_long_series_are_cut_into_slices_with_the_same_result(spark):
    burn = spark.range(3000).select(
        F.lit("T").alias("tenant"), (F.col("id") % 11 % 3).alias("item_id"),
        F.timestamp_add("HOUR", F.pmod(F.col("id") * 7919, F.lit(100_003)), F.lit("2021-03-01").cast("timestamp_ntz"))
        .alias("posting_date"), F.lit(1.0).alias("this_burn"))
    base = B.burn_baselines(burn)
    for job, rows in ((B.posting_clusters, burn), (B.interval_exposure, base)):
        whole, cut, some = (sorted(job(rows, most_rows=n).collect()) for n in (10_000, 100, 900))
        assert whole == cut == some


def test_one_exchange_orders_the_series(spark, example_burn):
    plan = B.posting_clusters(example_burn)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_series_are_sorted_once_and_by_item_first(spark, example_burn):
    plan = B.posting_clusters(example_burn)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Sort [item_id") == 1


def test_cluster_totals_are_conserved(spark, sf001):
    burn = jobs._burn(spark, sf001)
    a = burn.groupBy("tenant", "item_id").agg(F.sum("this_burn").alias("a"))
    b = B.posting_clusters(burn).groupBy("tenant", "item_id").agg(F.sum("cluster_burn").alias("b"))
    bad = a.join(b, ["tenant", "item_id"], "full").where(F.abs(F.col("a") - F.col("b")) > 1e-6)
    assert bad.count() == 0


def test_archetypes_known_shapes(spark):
    # One front-loaded and one back-loaded series, plus a one-point series that is skipped.
    pts = spark.createDataFrame(
        [("T", 1, 1, 0.1, 0.9), ("T", 1, 2, 1.0, 1.0),
         ("T", 2, 1, 0.8, 0.1), ("T", 2, 2, 1.0, 1.0),
         ("T", 3, 1, 1.0, 1.0)],
        "tenant string, item_id long, cluster_seq int, elapsed_pct double, "
        "cumulative_burn_pct double")
    out = {r.item_id: r for r in B.curve_archetypes(pts).collect()}
    assert out[1].archetype == "front_loaded" and out[2].archetype == "back_loaded"
    assert 3 not in out
    assert abs(out[2].y50 - 0.1 * 0.5 / 0.8) < 1e-12
