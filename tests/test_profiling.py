import pytest
from pyspark.sql import functions as F

from buildrisk.operators import profiling as PR
from buildrisk.plans import profiling as jobs
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql, cols", [
    (jobs.payment_consistency_checks, jobs.PAYMENT_CONSISTENCY_CHECKS_SQL, None),
    (jobs.grain_profile, jobs.GRAIN_PROFILE_SQL, None),
    (jobs.tenant_risk_summary, jobs.TENANT_RISK_SUMMARY_SQL,
     ["tenant", "projects", "labelled", "delayed_share", "median_delay"]),
    (jobs.feature_label_reconciliation, jobs.FEATURE_LABEL_RECONCILIATION_SQL,
     ["tenant", "matched", "feature_only", "label_only", "matched_class0", "matched_class1",
      "matched_class2"]),
    (jobs.duplicate_profile, jobs.DUPLICATE_PROFILE_SQL, None),
])
def test_profiles_match_sql(spark, sf001, duck_sf001, job, sql, cols):
    assert_same(job(spark, sf001), duck_sf001, sql, rel=1e-7, abs_=1e-6, columns=cols)


def test_column_profile_counts_blank_as_missing(spark):
    # Made-up rows: one blank-only text, one null, two equal values.
    df = spark.createDataFrame([("a", 1), ("a", None), ("  \t", 2), (None, 2)],
                               "t string, n int")
    out = {r.column_name: r for r in PR.column_profile({"x": df}).collect()}
    assert (out["t"].missing, out["t"].distinct, out["t"].top_value, out["t"].top_count) == (
        2, 1, "a", 2)
    assert (out["n"].missing, out["n"].distinct, out["n"].top_value) == (1, 2, "2")


def test_top_rows_are_exact_under_salting(spark, sf001):
    facts = jobs.C.facts(jobs.C.tables(spark, sf001))
    top = PR.top_payment_rows(facts, k=5).where("side = 'positive'")
    for tenant in [r.tenant for r in top.select("tenant").distinct().collect()]:
        got = [float(r.amount) for r in top.where(F.col("tenant") == tenant).orderBy("rank").collect()]
        want = [float(r.amount) for r in facts.where((F.col("tenant") == tenant)
                                                     & (F.col("amount") > 0))
                .orderBy(F.col("amount").desc()).limit(5).collect()]
        assert got == want


def test_histogram_has_every_bin(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "percent_delayed double")
    h = PR.trimmed_histogram(df, "percent_delayed").orderBy("bin").collect()
    assert [r.bin for r in h] == list(range(20))
    assert sum(r["count"] for r in h) == 99  # 0 and 100 fall outside [q01, q99]


def test_approximate_quantiles_within_rank_error(spark, sf001):
    t = jobs.C.tables(spark, sf001)
    approx = {r.tenant: r for r in PR.approximate_amount_quantiles(t.pay_details).collect()}
    for tenant, r in approx.items():
        vals = sorted(float(x.amount) for x in t.pay_details.where(
            (F.col("tenant") == tenant) & F.col("amount").isNotNull()).select("amount").collect())
        n = len(vals)
        for p, q in [(0.01, r.q01), (0.5, r.q50), (0.99, r.q99)]:
            lo = vals[max(0, int((p - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((p + 0.01) * n))]
            assert lo <= q <= hi
