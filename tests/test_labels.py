import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from buildrisk.operators import labels as L
from buildrisk.plans import common as C
from buildrisk.plans import labels as jobs
from buildrisk.sources.tables import SCHEMAS, table_path
from buildrisk.sources.workspace import run_dir
from tests.compare import assert_same


def test_payment_facts_match_sql(spark, sf001, duck_sf001):
    facts = jobs.payment_fact_build(spark, sf001)
    assert facts.dtypes[-1] == ("amount", "decimal(37,8)")
    assert_same(facts, duck_sf001, jobs.PAYMENT_FACTS_SQL)


def test_payments_are_sorted_once_and_by_posting_first(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table was small
    try:
        plan = C.facts(C.tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("ShuffledHashJoin") == 2 and plan.count("Sort [w_posting_id") == 2
    assert "Sort [tenant" not in plan


def test_delay_labels_match_sql(spark, sf001, duck_sf001):
    labels = jobs.schedule_delay_labels(spark, sf001)
    assert dict(labels.dtypes)["posted_amount"] == "decimal(38,8)"
    assert_same(labels, duck_sf001, jobs.SCHEDULE_DELAY_LABELS_SQL)


def test_class_counts_match_sql(spark, sf001, duck_sf001):
    assert_same(jobs.delay_class_counts_by_tenant(spark, sf001), duck_sf001,
                jobs.DELAY_CLASS_COUNTS_SQL)


def test_overrun_labels_match_sql(spark, sf001, duck_sf001):
    assert_same(jobs.budget_overrun_labels(spark, sf001), duck_sf001,
                jobs.BUDGET_OVERRUN_LABELS_SQL)


def test_delay_boundaries(spark):
    # Planned 100 days; posting spans of 70, 95 and 96 days give 0, 25 and 26 percent.
    rows = []
    for pid, span in [(1, 70), (2, 95), (3, 96)]:
        rows.append(("T", pid, "2020-01-01", "2020-04-10", "2021-01-01", 10))
        rows.append(("T", pid, "2020-01-01", "2020-04-10",
                     f"2021-01-01 + {span}", 10))
    df = spark.createDataFrame(
        [("T", p, s, e, pd) for (_, p, s, e, pd, _) in rows],
        "tenant string, project_id long, s string, e string, p string")
    facts = df.select(
        "tenant", "project_id",
        F.to_timestamp_ntz("s").alias("contract_start"),
        F.to_timestamp_ntz("e").alias("contract_closure"),
        F.when(F.col("p").contains("+"),
               F.timestamp_add("DAY", F.split("p", r" \+ ")[1].cast("int"),
                               F.to_timestamp_ntz(F.lit("2021-01-01"))))
        .otherwise(F.to_timestamp_ntz("p")).alias("posting_date"),
        F.lit(1).cast("decimal(37,8)").alias("amount"))
    out = {r.project_id: r for r in L.schedule_delay_labels(facts).collect()}
    assert [out[i].percent_delayed for i in (1, 2, 3)] == [0.0, 25.0, 26.0]
    assert [out[i].risk_class for i in (1, 2, 3)] == [0, 1, 2]


def test_zero_planned_duration_is_excluded(spark):
    facts = spark.createDataFrame(
        [("T", 1)], "tenant string, project_id long").select(
        "tenant", "project_id",
        F.to_timestamp_ntz(F.lit("2020-01-01")).alias("contract_start"),
        F.to_timestamp_ntz(F.lit("2020-01-01 10:00:00")).alias("contract_closure"),
        F.to_timestamp_ntz(F.lit("2020-02-01")).alias("posting_date"),
        F.lit(5).cast("decimal(37,8)").alias("amount"))
    r = L.schedule_delay_labels(facts).collect()[0]
    assert r.percent_delayed is None and r.risk_class is None
    assert r.exclusion_reason == "nonpositive_planned_duration"


def test_label_profile_counts(spark, sf001):
    labels = C.delay_labels(C.tables(spark, sf001))
    prof = {(r.kind, r.value): r for r in L.label_profile(labels).collect()}
    n_labelled = labels.where("risk_class is not null").count()
    assert sum(r["count"] for k, r in prof.items() if k[0] == "class") == n_labelled
    assert prof[("stat", "min")].stat <= prof[("stat", "q50")].stat <= prof[("stat", "max")].stat


def test_label_refresh_reads_a_batch_once_and_changes_its_projects_only(spark, tmp_path):
    # Tables made up for this test: item 10 belongs to project 1 and item 20 to project 2; both have repeated and empty rows.
    day = dt.datetime(2024, 1, 1)

    def write(name, *rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(str(tmp_path), name))

    for i in (1, 2):
        write("project_main", *[("t", i, "p", None, None, None)] * i, ("t", i + 5, None, None, None, None))
        write("contract_master", ("t", i, i, None, None, day, day + dt.timedelta(days=50 * i)))
        write("commitments", ("t", i, "CONTMGT", i))
        write("item_details", ("t", 10 * i, i, "CONTMGT", "a", None, Decimal(3), Decimal(1), None, None))
    write("pay_estimates", ("t", 7, 1, "A", None, None))

    def posting(key, item, days):
        return "t", key, item, item and item // 10, "ITMPOST", "A", day + dt.timedelta(days=days), day

    def detail(key, item):
        return "t", key, item, 7, Decimal(2), Decimal(1), None

    batches = [([detail(1, 10), detail(2, 20), detail(2, 20), detail(None, None)], [posting(1, 10, 5), posting(2, 20, 5)]),
               ([detail(3, 10), detail(2, 10)], [posting(3, 10, 40), posting(None, None, 90)]), ([], [])]
    t, read = C.tables(spark, str(tmp_path)), spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    store = C.label_refresher(spark, t, run_dir(spark, "label_refresh_check"))
    for i, (details, postings) in enumerate(batches):
        new = spark.createDataFrame(details, SCHEMAS["pay_details"]), spark.createDataFrame(postings, SCHEMAS["work_postings"])
        assert store.apply(str(i), new[0].mapInPandas(counted, new[0].schema), new[1]) == "committed"
        assert store.apply(str(i), *new) == "skipped"
        write("pay_details", *details)
        write("work_postings", *postings)
        want = jobs.schedule_delay_labels(spark, str(tmp_path))
        assert sorted(store.current_labels().collect()) == sorted(want.collect()) != []
    assert read.value == sum(len(details) for details, _ in batches)
    # The second batch has a detail of project 1 that names a posting of project 2, which stays as it was.
    touched = store._touched(*(log.read_batch("1", SCHEMAS[name]) for log, name in (
        (store.details, "pay_details"), (store.postings, "work_postings"))))
    assert touched.collect() == [("t", 1)]
