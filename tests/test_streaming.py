"""Streaming jobs against batch results, and restarts that change nothing."""

import datetime as dt
from decimal import Decimal
from buildrisk.plans import common as C
from buildrisk.sources.tables import SCHEMAS, table_path
from buildrisk.sources.workspace import run_dir
from buildrisk.streaming import jobs as SJ


def test_daily_burn_takes_late_rows_of_a_posting_with_two_items(spark, tmp_path):
    # Rows made up for this test: posting 1 is entered for items 10 and 20, after its first detail.
    day = dt.datetime(2024, 1, 5, 12)
    root = run_dir(spark, "late_rows_check")

    def add(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def totals():
        streams = [SJ.read_stream(spark, f"{tmp_path}/{n}", SCHEMAS[n]) for n in ("work_postings", "pay_details")]
        return sorted(tuple(r) for r in SJ.stream_daily_burn(spark, *streams, root).collect())

    def detail(item, amount):
        return "t", 1, item, 7, Decimal(1), Decimal(1), amount

    add("pay_details", [detail(10, Decimal(5))])
    add("work_postings", [("t", 2, 10, 3, "ITMPOST", "A", day, day)])
    assert totals() == []
    add("work_postings", [("t", 1, 10, 3, "ITMPOST", "A", day, day), ("t", 1, 20, 3, "ITMPOST", "A", day, day)])
    assert totals() == [("t", 10, day.date(), Decimal(5), 1)]
    add("pay_details", [detail(10, Decimal(2)), detail(20, None)])
    want = [("t", 10, day.date(), Decimal(7), 2), ("t", 20, day.date(), None, 1)]
    assert totals() == want == totals()


def test_restart_changes_nothing(spark, sf001):
    root = run_dir(spark, "restart_check")
    stream = SJ.read_stream(spark, table_path(sf001, "work_postings"),
                            SCHEMAS["work_postings"])
    first = sorted(SJ.audit_late_postings(spark, stream, root).collect())
    again = sorted(SJ.audit_late_postings(spark, stream, root).collect())
    assert first == again


def test_late_points_bridge_clusters():
    t = dt.datetime(2024, 1, 1)
    c = SJ.merge_clusters([], [(t, 1.0), (t + dt.timedelta(days=6), 2.0)])
    assert len(c) == 2
    c = SJ.merge_clusters(c, [(t + dt.timedelta(days=3), 4.0)])
    assert len(c) == 1 and c[0][2] == 7.0 and c[0][3] == 3


def test_stream_keeps_each_cluster_once_when_late_rows_bridge(spark, tmp_path):
    t, root = dt.datetime(2024, 1, 1), run_dir(spark, "bridge_check")
    step = dt.timedelta(microseconds=1)
    schema = "tenant string, item_id bigint, posting_date timestamp_ntz, this_burn double"

    def clusters(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/burn")
        stream = SJ.read_stream(spark, f"{tmp_path}/burn", spark.read.parquet(f"{tmp_path}/burn").schema)
        return sorted(tuple(r)[2:] for r in SJ.stream_posting_clusters(spark, stream, root).collect())

    def at(days, burn, more=dt.timedelta()):
        return "t", 1, t + dt.timedelta(days=days) + more, burn

    end = t + dt.timedelta(days=9) + step
    assert clusters([at(0, 1.0), at(6, 2.0), at(9, 4.0, step)]) == [
        (1, t, t, 1.0, 1), (2, t + dt.timedelta(days=6), t + dt.timedelta(days=6), 2.0, 1), (3, end, end, 4.0, 1)]
    assert clusters([at(3, 8.0)]) == [(1, t, t + dt.timedelta(days=6), 11.0, 3), (2, end, end, 4.0, 1)]
    # All clusters are in the last batch, and no batch holds one twice.
    assert SJ.latest_batch(SJ.BatchLog(spark, f"{root}/sink"), SJ.CLUSTER_ROWS).count() == 2
