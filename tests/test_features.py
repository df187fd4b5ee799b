import pytest
from pyspark.sql import functions as F

from buildrisk.operators import containers as CT
from buildrisk.operators import features as FE
from buildrisk.plans import change_orders as co
from buildrisk.plans import features as fe
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (fe.schedule_features, fe.SCHEDULE_FEATURES_SQL),
    (fe.planned_value_features, fe.PLANNED_VALUE_FEATURES_SQL),
    (fe.price_quantity_features, fe.PRICE_QUANTITY_FEATURES_SQL),
    (fe.scope_features, fe.SCOPE_FEATURES_SQL),
    (co.change_order_lifecycle, co.CHANGE_ORDER_LIFECYCLE_SQL),
    (co.late_change_activity, co.LATE_CHANGE_ACTIVITY_SQL),
    (co.change_order_coverage, co.CHANGE_ORDER_COVERAGE_SQL),
    (co.early_time_change_features, co.EARLY_TIME_CHANGE_FEATURES_SQL),
])
def test_jobs_match_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql, rel=1e-7, abs_=1e-6)


def test_value_concentration_example(spark):
    # Item values 60, -40 and 0 in one project.
    setup = spark.createDataFrame(
        [("T", 1, 10, 1, 60.0), ("T", 1, 10, 2, -40.0), ("T", 1, 10, 3, 0.0)],
        "tenant string, project_id long, contract_id long, item_id long, value double")
    sched = spark.createDataFrame([("T", 1, 100)], "tenant string, project_id long, planned_days int")
    r = FE.planned_value_features(setup, sched).collect()[0]
    assert (r.signed_value, r.abs_value) == (20.0, 100.0)
    assert abs(r.herfindahl - 0.52) < 1e-12 and abs(r.largest_share - 0.6) < 1e-12


def test_container_paths_inherit_and_depth(spark):
    rows = [("T", 1, None, 9, "Root", "2020-01-01", None),
            ("T", 2, 1, 9, "Mid", None, "2021-01-01"),
            ("T", 3, 2, 9, "Leaf", None, None),
            ("T", 4, 99, 9, "Orphan", None, None)]
    df = spark.createDataFrame(rows, "tenant string, container_id long, parent_container_id long, "
                                     "contract_id long, container_name string, s string, e string")
    df = df.select("tenant", "container_id", "parent_container_id", "contract_id", "container_name",
                   F.lit(None).cast("string").alias("phase_name"),
                   F.col("s").cast("timestamp_ntz").alias("phase_start"),
                   F.col("e").cast("timestamp_ntz").alias("phase_end"))
    out = {r.container_id: r for r in CT.container_paths(df).collect()}
    assert out[3].path == "Root / Mid / Leaf" and out[3].depth == 3
    assert str(out[3].phase_start)[:10] == "2020-01-01" and str(out[3].phase_end)[:10] == "2021-01-01"
    assert out[4].depth == 1


def test_container_cycle_fails(spark):
    df = spark.createDataFrame(
        [("T", 1, 2, 9, "A"), ("T", 2, 1, 9, "B"), ("T", 3, None, 9, "R")],
        "tenant string, container_id long, parent_container_id long, contract_id long, "
        "container_name string").select(
        "*", F.lit(None).cast("string").alias("phase_name"),
        F.lit(None).cast("timestamp_ntz").alias("phase_start"),
        F.lit(None).cast("timestamp_ntz").alias("phase_end"))
    with pytest.raises(RuntimeError):
        CT.container_paths(df)
