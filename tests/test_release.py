"""Bands and policy of the release checks, and rules for early change orders and null durations."""

import datetime as dt

from pyspark.sql import functions as F

from buildrisk.operators import release as R
from buildrisk.operators.change_orders import early_time_change_features
from buildrisk.operators.profiling import column_profile


def test_policy_statuses(spark):
    measures = spark.createDataFrame([("a", 0.7), ("b", 0.7), ("c", 0.7)], "subject string, measured double")
    policy = spark.createDataFrame(
        [("a", 0.5, None), ("b", None, 0.5), ("c", None, None), ("absent", 0.1, None)],
        "subject string, lowest double, highest double")
    got = {r.subject: r.status for r in R.against_policy(measures, policy).collect()}
    assert got == {"a": "pass", "b": "fail", "c": "warn", "absent": "fail"}


def test_each_band_must_be_large_enough(spark):
    rows = [("holdout", 30, k % 3) for k in range(24)] + [("holdout", 400, k % 2) for k in range(40)] \
        + [("holdout", None, 0)]
    projects = spark.createDataFrame(rows, "split string, days int, label int")
    bands = R.project_bands(F.col("days"), F.lit(5.0), F.lit(7), F.lit(0))
    got = {(r.family, r.band): r.enough for r in R.band_support(projects, bands, "label")
           .where("split = 'holdout'").collect()}
    assert got["planned duration", "below 60 days"]
    assert not got["planned duration", "365 days or more"]  # no row of class 2
    assert not got["planned duration", "below 365 days"]  # no row at all
    assert not got["planned duration", None]  # a project without a duration


def test_early_rows_need_no_valid_envelope_of_their_own(spark):
    day = dt.datetime(2020, 1, 1)
    end = day + dt.timedelta(days=100)
    rows = [("t", 1, 1, 1, 100, day, end, day, day + dt.timedelta(days=10), 5.0),
            ("t", 1, 2, 1, 100, day, None, day, day + dt.timedelta(days=20), 7.0),
            ("t", 1, 3, 1, 100, day, end, day, day + dt.timedelta(days=60), 9.0)]
    orders = spark.createDataFrame(
        rows, "tenant string, project_id long, change_order_id long, is_approved int, "
        "project_planned_duration_days int, project_planned_start_date timestamp_ntz, "
        "project_planned_end_date timestamp_ntz, change_order_created_on timestamp_ntz, "
        "change_order_approved_on timestamp_ntz, added_days double")
    got = early_time_change_features(orders).first()
    assert (got.rows, got.orders, got.sum_days) == (2, 2, 12.0)


def test_times_that_differ_below_a_second_are_distinct(spark):
    times = spark.sql("select explode(array(timestamp'2020-01-01 00:00:00.1', "
                      "timestamp'2020-01-01 00:00:00.2', timestamp'2020-01-01 00:00:00.2')) as at")
    got = column_profile({"t": times}).first()
    assert (got.distinct, got.top_value, got.top_count) == (2, "2020-01-01 00:00:00.2", 2)
