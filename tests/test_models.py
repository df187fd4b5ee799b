import pytest
from pyspark.sql import functions as F

from buildrisk.operators import evaluation as EV
from buildrisk.operators import modeling as M
from buildrisk.plans import models as jobs


@pytest.fixture(scope="module")
def run(spark, sf001):
    return jobs.ModelingRun(spark, sf001)


def test_holdout_is_order_independent(spark):
    rows = spark.createDataFrame([("A", i, i % 3) for i in range(60)],
                                 "tenant string, project_id long, risk_class int")
    a = {(r.project_id, r.split) for r in M.assign_holdout(rows).collect()}
    b = {(r.project_id, r.split) for r in M.assign_holdout(rows.orderBy(F.rand(7))
                                                              .repartition(5)).collect()}
    assert a == b


def test_hash_fraction_known_value(spark):
    r = spark.range(1).select(
        M.sha256_fraction(F.lit("v1|A|7|42")).alias("f")).first()
    assert abs(r.f - 0.5378648462940875) < 1e-15


def test_temporal_split_counts(spark):
    rows = spark.createDataFrame(
        [("T", i, f"{2020 + i}-01-01" if i < 5 else None) for i in range(6)],
        "tenant string, project_id long, d string").select(
        "tenant", "project_id", F.col("d").cast("timestamp_ntz").alias("planned_start"))
    out = M.temporal_split(rows, 0.4).collect()
    assert len(out) == 5
    assert sorted(r.split for r in out).count("test") == 2
    assert str(out[0].boundary)[:10] == "2023-01-01"


def test_qualification_reasons(spark):
    rows = spark.createDataFrame(
        [("T", i, float(i), float(i), 1.0, float(i)) for i in range(1, 5)],
        "tenant string, project_id long, a double, b double, c double, targetx double")
    q = {r.feature: r for r in M.qualify_features(rows, ["a", "b", "c", "targetx"],
                                                  min_non_null=1).collect()}
    assert q["a"].accepted and q["a"].reasons == ""
    assert q["b"].reasons == "duplicate_feature_vector"
    assert q["c"].reasons == "zero_variance"
    assert q["targetx"].reasons.startswith("prohibited_feature")


def test_folds_are_balanced(run):
    folds, k = M.stratified_folds(run.dev)
    sizes = folds.groupBy("risk_class", "fold").count().collect()
    for c in (0, 1, 2):
        s = [r["count"] for r in sizes if r.risk_class == c]
        assert max(s) - min(s) <= 1


def test_holdout_predictions_are_valid(run):
    pred = run.holdout_predictions
    assert pred.count() == run.holdout.count()
    bad = pred.where(F.abs(F.col("p0") + F.col("p1") + F.col("p2") - 1) > 1e-9).count()
    assert bad == 0
    summ = EV.summary_metrics(EV.confusion_counts(pred)).first()
    maj = M.majority_class(run.dev, "risk_class")
    base = EV.summary_metrics(EV.confusion_counts(
        run.holdout.select(F.col("risk_class").alias("actual"),
                           F.lit(maj).alias("predicted")))).first()
    assert summ.macro_f1 > base.macro_f1


def test_metrics_on_known_predictions(spark):
    pred = spark.createDataFrame(
        [(0, 0, .8, .1, .1), (1, 1, .1, .8, .1), (2, 2, .1, .1, .8), (2, 1, .2, .5, .3)],
        "actual int, predicted int, p0 double, p1 double, p2 double")
    m = {(r.metric, r["class"]): r.value for r in EV.holdout_metrics_long(pred).collect()}
    assert m[("accuracy", "all")] == 0.75
    assert m[("class2_recall", "all")] == 0.5
    assert abs(m[("macro_f1", "all")] - (1 + 2 / 3 + 2 / 3) / 3) < 1e-12


def test_auc_all_ties_is_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.5, 1)], "s double, y int")
    assert EV.binary_auc(df.withColumn("g", F.lit(1)), ["g"], "s", "y").first().auc == 0.5


def test_ntile_matches_spark(spark):
    from pyspark.sql import Window
    for n in (7, 10, 23):
        df = spark.range(n).withColumn("n", F.lit(n))
        a = [r.b for r in df.select(EV.ntile_of_rank(F.col("id"), F.col("n"), 10).alias("b"))
             .orderBy("id").collect()]
        b = [r.b for r in df.select(F.ntile(10).over(Window.orderBy("id")).alias("b"))
             .orderBy("id").collect()]
        assert a == b


def test_calibration_slope_of_probabilities_that_are_too_extreme(spark):
    # A class is right half as strongly as its log-odds say: slope 1/2, intercept 0.
    rows = [(int(i < ones), 1 - p, p, 0.0) for p, ones in ((0.9, 150), (0.1, 50)) for i in range(200)]
    got = {r["class"]: r for r in EV.calibration_slope(
        spark.createDataFrame(rows, "actual int, p0 double, p1 double, p2 double")).collect()}
    assert (got[1].slope, got[1].intercept, got[1].rows) == pytest.approx((0.5, 0.0, 400), abs=1e-6) and got[1].converged
