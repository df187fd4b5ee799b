"""Jobs: training data, splits, screening, forests, evaluation and scoring.

One ``ModelingRun`` assembles the labelled feature matrix once per job:
labels joined one-to-one to dense setup features and project keyword
counts, split by the locked hash holdout, and checkpointed to the session's
checkpoint folder because every fit and metric re-reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.functions.stats import global_linear_quantiles
from buildrisk.operators import change_orders as CO
from buildrisk.operators import evaluation as EV
from buildrisk.operators import features as FE
from buildrisk.operators import keywords as KW
from buildrisk.operators import labels as L
from buildrisk.operators import modeling as M
from buildrisk.plans import common as C
from buildrisk.plans import features as FP
from buildrisk.sources.tables import Tables
from buildrisk.sources.workspace import ensure_checkpoint_dir, run_dir

KEY = M.KEY
PRED_COLUMNS = ("tenant", "project_id", "actual", "predicted", "p0", "p1", "p2")


class ModelingRun:
    """Labelled feature rows, screened features, medians and fitted forests of one run."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str = "delay"):
        self.spark = spark
        self.t: Tables = C.tables(spark, data_dir)
        self.target = target
        self.label = "risk_class" if target == "delay" else "overrun_class"

    @cached_property
    def labels(self) -> DataFrame:
        return C.delay_labels(self.t)

    @cached_property
    def feature_tables(self) -> dict[str, DataFrame]:
        t = self.t
        return FE.setup_feature_tables(t.project_main, t.contract_master, t.item_details,
                                       t.commitments)

    @cached_property
    def keyword_counts(self) -> DataFrame:
        vocab, _, pt, *_ = FP.vocabulary(self.t)
        self._vocab = vocab
        return KW.project_keyword_counts(pt, vocab)

    @cached_property
    def words(self) -> list[str]:
        self.keyword_counts
        # The project-family vocabulary is capped at 1,000 words, so collecting it is bounded.
        return sorted(r.word for r in self._vocab.where(F.col("family") == "project")
                      .select("word").collect())

    @property
    def dense(self) -> DataFrame:
        return FE.dense_setup_features(self.feature_tables)

    @cached_property
    def matrix(self) -> tuple[DataFrame, list[str]]:
        return M.feature_matrix(self.dense, self.keyword_counts, self.words)

    @property
    def features(self) -> list[str]:
        return self.matrix[1]

    @cached_property
    def rows(self) -> DataFrame:
        """Labelled rows with ``split``; checkpointed because every later step re-reads them."""
        if self.target == "delay":
            lab = self.labels
            extra = ("percent_delayed",)
        else:
            lab = L.budget_overrun_labels(self.labels, L.planned_item_value(
                self.t.item_details, self.t.contract_master))
            extra = ("percent_overrun",)
        rows = M.assign_holdout(M.labelled_rows(lab, self.matrix[0], self.label, extra))
        ensure_checkpoint_dir(self.spark)
        return rows.checkpoint()

    @property
    def dev(self) -> DataFrame:
        return self.rows.where(F.col("split") == "development")

    @property
    def holdout(self) -> DataFrame:
        return self.rows.where(F.col("split") == "holdout")

    @cached_property
    def qualification(self) -> DataFrame:
        return C.materialize(M.qualify_features(self.dev, self.features))

    @cached_property
    def accepted(self) -> list[str]:
        return [r.feature for r in self.qualification.where("accepted").collect()]

    def medians_for(self, train: DataFrame) -> dict[str, float]:
        """Medians of the accepted features that can be missing; keyword counts never are."""
        dense = [f for f in self.accepted if not f.startswith(M.KEYWORD_PREFIX)]
        return {r.feature: r.median for r in M.training_medians(train, dense).collect()} if dense else {}

    @cached_property
    def medians(self) -> dict[str, float]:
        return self.medians_for(self.dev)

    def fit(self, train: DataFrame, medians: dict[str, float] | None = None,
            params: dict | None = None) -> PipelineModel:
        if not self.accepted:
            raise M.DataContractError("no feature passed screening; nothing to train on")
        med = self.medians if medians is None else medians
        return M.fit_forest_classifier(M.impute(train, med), self.accepted, self.label, params)

    @cached_property
    def model(self) -> PipelineModel:
        return self.fit(self.dev)

    def predict(self, model: PipelineModel, df: DataFrame,
                medians: dict[str, float] | None = None) -> DataFrame:
        med = self.medians if medians is None else medians
        pred = M.predict_classes(model, M.impute(df, med), [*KEY, self.label])
        return pred.withColumnRenamed(self.label, "actual").select(*PRED_COLUMNS)

    @cached_property
    def holdout_predictions(self) -> DataFrame:
        return C.materialize(self.predict(self.model, self.holdout))

    def out_of_fold(self, rows: DataFrame | None = None, k: int = 5) -> DataFrame:
        """Out-of-fold predictions over stratified folds of ``rows`` (development by default)."""
        rows = self.dev if rows is None else rows
        folds, k = M.stratified_folds(rows, self.label, k)
        with_fold = rows.join(folds.select(*KEY, "fold"), KEY)
        parts = []
        for f in range(k):
            train = with_fold.where(F.col("fold") != f)
            med = self.medians_for(train)
            model = self.fit(train, med)
            parts.append(self.predict(model, with_fold.where(F.col("fold") == f), med)
                         .withColumn("fold", F.lit(f)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# ---- splits and screening ---------------------------------------------------------------

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked hash holdout of labelled projects; fails when a split lacks 2 rows of a class."""
    run = ModelingRun(spark, data_dir)
    M.check_class_support(run.rows, "split", "risk_class")
    return run.rows.select(*KEY, "split", "risk_class")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.temporal_split(ModelingRun(spark, data_dir).rows)


def tenant_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tenant_holdout_splits(ModelingRun(spark, data_dir).rows)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_folds(ModelingRun(spark, data_dir).dev)[0]


def qualify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelingRun(spark, data_dir).qualification


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of accepted features and how many missing values they fill (no feature: no rows)."""
    run = ModelingRun(spark, data_dir)
    if not run.accepted:
        return spark.createDataFrame([], "feature string, median double, filled bigint")
    med = M.training_medians(run.dev, run.accepted)
    filled = (M.long_features(run.rows, run.accepted).groupBy("feature")
              .agg(F.count_if(F.col("value").isNull()).alias("filled")))
    return med.join(filled, "feature").select("feature", "median", "filled")


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-class and training-median baselines scored on the holdout."""
    run = ModelingRun(spark, data_dir)
    maj = M.majority_class(run.dev, "risk_class")
    med = global_linear_quantiles(run.dev.where(F.col("percent_delayed").isNotNull()),
                                  "percent_delayed", [0.5])[0]
    pred = run.holdout.select(F.col("risk_class").alias("actual"),
                              F.lit(maj).alias("predicted"))
    summ = EV.summary_metrics(EV.confusion_counts(pred))
    mae = run.holdout.agg(F.avg(F.abs(F.col("percent_delayed") - F.lit(med))).alias("mae")) \
        .first().mae
    return summ.select(F.lit(maj).alias("majority_class"), "accuracy", "macro_f1",
                       F.lit(med).cast("double").alias("median_value"),
                       F.lit(mae).cast("double").alias("mae"))


# ---- training ---------------------------------------------------------------------------

def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted delay forest, save it with its feature list and medians,
    write out-of-fold predictions and long metrics, and return holdout predictions."""
    run = ModelingRun(spark, data_dir)
    out = run_dir(spark, "delay_classifier")
    run.model.save(f"{out}/model")
    spark.createDataFrame([(i, f, run.medians.get(f)) for i, f in enumerate(run.accepted)],
                          "position int, feature string, median double") \
        .write.mode("errorifexists").parquet(f"{out}/features")
    hold = C.write_read(run.holdout_predictions, f"{out}/holdout_predictions")
    oof = C.write_read(run.out_of_fold(), f"{out}/oof_predictions")
    insample = run.predict(run.model, run.dev)
    metrics = None
    for name, pred in (("in_sample", insample), ("out_of_fold", oof.drop("fold")),
                       ("holdout", hold)):
        m = EV.holdout_metrics_long(pred).withColumn("population", F.lit(name))
        metrics = m if metrics is None else metrics.unionByName(m)
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    return hold


def train_overrun_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelingRun(spark, data_dir, target="overrun")
    return run.holdout_predictions


def delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest regression of percent delayed, predicted on the holdout."""
    run = ModelingRun(spark, data_dir)
    train = M.impute(run.dev, run.medians)
    model = M.fit_forest_regressor(train, run.accepted, "percent_delayed")
    pred = model.transform(M.impute(run.holdout, run.medians))
    return pred.select(*KEY, F.col("percent_delayed").alias("actual"),
                       F.col("_pred").alias("predicted"))


def temporal_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older projects, predict the newest fifth by planned start."""
    run = ModelingRun(spark, data_dir)
    split = M.temporal_split(run.rows)
    rows = run.rows.join(split.select(*KEY, F.col("split").alias("_tsplit")), KEY)
    train = rows.where(F.col("_tsplit") == "train")
    med = run.medians_for(train)
    model = run.fit(train, med)
    return run.predict(model, rows.where(F.col("_tsplit") == "test"), med)


def change_order_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated delay-class forest on early change-order features only."""
    t = C.tables(spark, data_dir)
    labels = C.delay_labels(t).where(F.col("risk_class").isNotNull()) \
        .select(*KEY, "risk_class")
    tf = CO.early_time_change_features(t.time_change_orders)
    bf = CO.early_budget_change_features(
        t.budget_change_lines, L.planned_item_value(t.item_details, t.contract_master))
    tcols = [c for c in tf.columns if c not in KEY]
    bcols = [c for c in bf.columns if c not in KEY]
    tf = tf.select(*KEY, *[F.col(c).cast("double").alias(f"time_{c}") for c in tcols])
    bf = bf.select(*KEY, *[F.col(c).cast("double").alias(f"budget_{c}") for c in bcols])
    feats = [f"time_{c}" for c in tcols] + [f"budget_{c}" for c in bcols]
    rows = labels.join(tf, KEY, "left").join(bf, KEY, "left").fillna(0.0, subset=feats)
    M.assert_unique(rows, KEY, "change-order feature rows")
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    folds, k = M.stratified_folds(rows, "risk_class", 5)
    with_fold = rows.join(folds.select(*KEY, "fold"), KEY)
    parts = []
    for f in range(k):
        model = M.fit_forest_classifier(with_fold.where(F.col("fold") != f), feats,
                                        "risk_class")
        pred = M.predict_classes(model, with_fold.where(F.col("fold") == f),
                                 [*KEY, "risk_class", "fold"])
        parts.append(pred)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*KEY, F.col("fold").cast("int"), F.col("risk_class").alias("actual"),
                      "predicted", "p0", "p1", "p2")


def tenant_model_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tenant model decision; tenants with setup features but no labels are written apart."""
    run = ModelingRun(spark, data_dir)
    out = M.tenant_model_eligibility(run.rows)
    unlabelled = (run.feature_tables["schedule"].select("tenant").distinct()
                  .join(run.rows.select("tenant").distinct(), "tenant", "left_anti"))
    unlabelled.write.mode("errorifexists").parquet(run_dir(spark, "unlabelled_tenants"))
    return out


# ---- evaluation of the holdout predictions ----------------------------------------------

def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.holdout_metrics_long(ModelingRun(spark, data_dir).holdout_predictions)


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.calibration_error(ModelingRun(spark, data_dir).holdout_predictions)


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.bootstrap_intervals(ModelingRun(spark, data_dir).holdout_predictions)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelingRun(spark, data_dir)
    bands = run.feature_tables["schedule"].select(
        *KEY, EV.duration_band("planned_days").alias("band"))
    return EV.subgroup_metrics(run.holdout_predictions.join(bands, KEY, "left")
                               .fillna("invalid", subset=["band"]))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.precision_recall_curve(ModelingRun(spark, data_dir).holdout_predictions)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.threshold_sweep(ModelingRun(spark, data_dir).holdout_predictions)


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.prediction_profile(ModelingRun(spark, data_dir).holdout_predictions)


def calibration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.calibration_slope(ModelingRun(spark, data_dir).holdout_predictions)


def regression_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.regression_evaluation(delay_regressor(spark, data_dir))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and surplus prediction keys, and tenants with features but no labels."""
    run = ModelingRun(spark, data_dir)
    expected = run.rows.select(*KEY)
    preds = (run.holdout_predictions.select(*KEY).withColumn("population", F.lit("holdout"))
             .unionByName(run.out_of_fold().select(*KEY)
                          .withColumn("population", F.lit("out_of_fold"))))
    missing = expected.join(preds.select(*KEY).distinct(), KEY, "left_anti") \
        .select(F.lit("missing").alias("kind"), *KEY)
    surplus = (preds.groupBy("population", *KEY).count().where(F.col("count") > 1)
               .select(F.lit("surplus").alias("kind"), *KEY).distinct())
    unl = (run.feature_tables["schedule"].select("tenant").distinct()
           .join(run.rows.select("tenant").distinct(), "tenant", "left_anti")
           .select(F.lit("unlabelled_tenant").alias("kind"), "tenant",
                   F.lit(None).cast("long").alias("project_id")))
    return missing.unionByName(surplus).unionByName(unl)


def pairwise_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delay classes the model confuses on the holdout."""
    return EV.pairwise_auc(ModelingRun(spark, data_dir).holdout_predictions)
