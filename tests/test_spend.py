"""Spend of projects against SQL over the same tables, and on small rows made up for the tests."""

from datetime import datetime

import pytest

from buildrisk.operators import spend as SP
from buildrisk.plans import spend as jobs
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.burn_stage_funnel, jobs.BURN_STAGE_FUNNEL_SQL),
    (jobs.project_spend_curve, jobs.PROJECT_SPEND_CURVE_SQL),
    (jobs.current_spend_position, jobs.CURRENT_SPEND_POSITION_SQL),
])
def test_spend_jobs_match_sql(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql, rel=1e-7, abs_=1e-6)


def test_project_curve_of_two_clusters(spark):
    days = [(datetime(2021, 3, 1), 10), (datetime(2021, 3, 4), 20), (datetime(2021, 3, 31), 30)]
    facts = spark.createDataFrame([("T", 1, d, a) for d, a in days],
                                  "tenant string, project_id long, posting_date timestamp_ntz, amount int")
    rows = SP.project_spend_curve(facts).orderBy("cluster_seq").collect()
    assert [(r.elapsed_pct, r.cumulative_burn_pct) for r in rows] == [(pytest.approx(30 / 57), 0.5), (1.0, 1.0)]
    assert (rows[0].duration_band, rows[0].count_band, rows[0].size_band) == ("le_60", "le_2", "le_100000")


PROJECTS = "tenant string, project_id long, planned_start timestamp_ntz, planned_end timestamp_ntz, signed_value int"
PAID = "tenant string, project_id long, posting_date timestamp_ntz, amount int"


def test_position_against_finished_projects(spark):
    old = (datetime(2020, 1, 1), datetime(2020, 1, 21))
    new = (datetime(2021, 1, 1), datetime(2021, 1, 21))
    projects = [("T", 1, *old, 100), ("T", 2, *new, 100), ("T", 3, *new, 100), ("T", 4, *new, 0), ("T", 5, None, None, 9)]
    # Paid evenly: half on the tenth day, half on the last.
    paid = [("T", 1, datetime(2020, 1, 11), 50), ("T", 1, datetime(2020, 1, 21), 50), ("T", 2, datetime(2021, 1, 5), 90)]
    got = {r.project_id: r for r in SP.spend_position(
        spark.createDataFrame(projects, PROJECTS), spark.createDataFrame(paid, PAID), datetime(2021, 1, 11)).collect()}
    assert set(got) == {2, 3}
    assert (got[2].expected_share, got[2].spent_share, got[2].position) == (0.5, 0.9, "fast")
    assert (got[3].spent, got[3].difference, got[3].position) == (0, -0.5, "slow")


def test_position_without_finished_projects(spark):
    projects = [("T", 1, datetime(2021, 1, 1), datetime(2021, 2, 1), 100)]
    row = SP.spend_position(spark.createDataFrame(projects, PROJECTS), spark.createDataFrame([], PAID),
                            datetime(2021, 1, 11)).first()
    assert (row.expected_share, row.difference, row.position) == (None, None, None)
