"""Training data, splits, feature screening, imputation and random-forest models.

The training matrix joins labelled projects one-to-one to the setup
features: dense numeric features plus project keyword counts (absent words
count 0).  Splits are order-independent functions of the key (hashes) or of
a distributed rank, so row order and partitioning never change them.
Forests are MLlib ``RandomForestClassifier`` / ``RandomForestRegressor``
fitted on executors; class weights n / (classes * n_class) enter through
``weightCol``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import finite, sha256_fraction
from buildrisk.functions.stats import group_quantiles, ordered_cumulative

KEY = ["tenant", "project_id"]
CLASSES = (0, 1, 2)
CLASS_LABELS = ("no_delay", "mild_delay", "significant_delay")
HOLDOUT_VERSION = "v1"
HOLDOUT_SEED = 42
HOLDOUT_FRACTION = 0.2
KEYWORD_PREFIX = "kw_"


class DataContractError(RuntimeError):
    """Raised when an input breaks a promise a job relies on (duplicate keys, thin classes)."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DataContractError(f"{what}: duplicate key among {list(keys)}")


def keyword_matrix(keyword_counts: DataFrame, words: Sequence[str]) -> DataFrame:
    """Project keyword counts pivoted to one ``kw_<word>`` column per kept word."""
    pivot = (keyword_counts.groupBy(*KEY).pivot("word", list(words))
             .agg(F.sum("occurrences")))
    return pivot.select(*KEY, *[F.col(f"`{w}`").cast("double").alias(KEYWORD_PREFIX + w)
                                for w in words])


def feature_matrix(dense: DataFrame, keyword_counts: DataFrame,
                   words: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Dense setup features joined to keyword counts (absent = 0); (matrix, feature names)."""
    kw = keyword_matrix(keyword_counts, words)
    kw_cols = [KEYWORD_PREFIX + w for w in words]
    dense_cols = [c for c in dense.columns if c not in (*KEY, "planned_start")]
    m = dense.join(kw, KEY, "left").fillna(0.0, subset=kw_cols)
    m = m.select(*KEY, "planned_start", *[finite(c).alias(c) for c in dense_cols + kw_cols])
    return m, dense_cols + kw_cols


def labelled_rows(labels: DataFrame, matrix: DataFrame, label_col: str = "risk_class",
                  extra: Sequence[str] = ("percent_delayed",)) -> DataFrame:
    """Labelled projects joined one-to-one to the feature matrix; a duplicate key fails."""
    lab = labels.where(F.col(label_col).isNotNull()).select(*KEY, label_col, *extra)
    rows = lab.join(matrix, KEY)
    assert_unique(rows, KEY, "labelled feature rows")
    return rows


def holdout_flag(version: str = HOLDOUT_VERSION, seed: int = HOLDOUT_SEED,
                 fraction: float = HOLDOUT_FRACTION) -> Column:
    """True for the locked holdout: SHA-256 of 'version|tenant|project|seed' below ``fraction``."""
    text = F.concat_ws("|", F.lit(version), F.col("tenant"),
                       F.col("project_id").cast("string"), F.lit(str(seed)))
    return sha256_fraction(text, 16) < fraction


def assign_holdout(rows: DataFrame) -> DataFrame:
    return rows.withColumn("split", F.when(holdout_flag(), "holdout").otherwise("development"))


def check_class_support(df: DataFrame, split_col: str, label_col: str, min_rows: int = 2,
                        splits: Sequence[str] = ("development", "holdout")) -> None:
    """Fail unless every split has at least ``min_rows`` rows of every class."""
    grid = [(s, c) for s in splits for c in CLASSES]
    counts = {(r[0], r[1]): r[2] for r in df.groupBy(split_col, label_col).count().collect()}
    thin = [(s, c, counts.get((s, c), 0)) for s, c in grid if counts.get((s, c), 0) < min_rows]
    if thin:
        raise DataContractError(f"splits lack {min_rows} rows of a class: {thin}")


def temporal_split(rows: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Newest max(1, ceil(n * fraction)) rows by (planned_start, tenant, project_id) are 'test'.

    The rank is distributed: rows are range-partitioned on the order and
    per-slice offsets complete the position, so no single task sorts all rows.
    """
    kept = rows.where(F.col("planned_start").isNotNull())
    ordered = kept.select(*KEY, "planned_start",
                          F.struct("planned_start", "tenant", "project_id").alias("_o"),
                          F.lit(1).alias("_w"), F.lit(0).alias("_g"))
    ranked = ordered_cumulative(ordered, ["_g"], "_o", "_w")
    n = kept.count()
    n_test = max(1, int(-(-n * fraction // 1))) if n else 0
    cut = n - n_test
    split = ranked.withColumn("split", F.when(F.col("cum_before") >= cut, "test")
                              .otherwise("train"))
    boundary = split.where(F.col("split") == "test").agg(
        F.min("planned_start").alias("boundary")).first().boundary
    return split.select(*KEY, "split",
                        F.lit(boundary).cast("timestamp_ntz").alias("boundary"))


def tenant_holdout_splits(rows: DataFrame, label_col: str = "risk_class", min_rows: int = 20,
                          min_class: int = 2) -> DataFrame:
    """Per tenant: rows and rows per class; eligible for leave-one-tenant-out evaluation."""
    agg = rows.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(label_col) == c).alias(f"class{c}") for c in CLASSES])
    ok = (F.col("rows") >= min_rows)
    for c in CLASSES:
        ok = ok & (F.col(f"class{c}") >= min_class)
    return agg.withColumn("eligible", ok)


def stratified_folds(dev: DataFrame, label_col: str = "risk_class", k: int = 5,
                     seed: int = HOLDOUT_SEED) -> tuple[DataFrame, int]:
    """Class-balanced folds: within each class, rows ordered by a seeded key hash are
    dealt round-robin, so fold sizes per class differ by at most one."""
    counts = {r[0]: r[1] for r in dev.groupBy(label_col).count().collect()}
    smallest = min(counts.get(c, 0) for c in CLASSES)
    k = min(k, smallest)
    if k < 2:
        raise DataContractError("stratified folds need at least 2 rows of every class")
    h = F.xxhash64(F.lit(seed), "tenant", "project_id")
    keyed = dev.select(*KEY, label_col, F.struct(h.alias("h"), "tenant", "project_id")
                       .alias("_o"), F.lit(1).alias("_w"))
    ranked = ordered_cumulative(keyed, [label_col], "_o", "_w")
    return ranked.select(*KEY, label_col, (F.col("cum_before") % k).cast("int").alias("fold")), k


PROHIBITED_PREFIX = "target"
MIN_NON_NULL = 50
MAX_MISSING_RATE = 0.95


def long_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(tenant, project_id, feature, value) for every row and feature (NULL kept)."""
    return rows.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])))


def qualify_features(dev: DataFrame, features: Sequence[str], min_non_null: int = MIN_NON_NULL,
                     max_missing_rate: float = MAX_MISSING_RATE) -> DataFrame:
    """Screen candidate features on development rows with ordered rejection reasons.

    Columns: feature, non_null, missing_rate, distinct, accepted, reasons.
    Duplicate vectors are found by an order-free fingerprint (sum of per-row
    64-bit hashes of key and value) and confirmed by an exact value join.
    """
    spark = dev.sparkSession
    names = sorted(features)
    long = long_features(dev, names)
    v = F.col("value")
    fp_row = F.xxhash64("tenant", "project_id", F.coalesce(v.cast("string"), F.lit("<null>")))
    stats = long.groupBy("feature").agg(
        F.count(v).alias("non_null"), F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(v).alias("distinct"),
        F.sum(fp_row.cast("decimal(38,0)")).alias("_fp"))
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                  "feature string, _pos int")
    stats = stats.join(F.broadcast(order), "feature")
    reasons = F.filter(F.array(
        F.when(F.lower("feature").startswith(PROHIBITED_PREFIX), F.lit("prohibited_feature")),
        F.when(F.col("non_null") < min_non_null, F.lit("insufficient_non_null_count")),
        F.when(1 - F.col("non_null") / F.col("_rows") > max_missing_rate,
               F.lit("excessive_missing_rate")),
        F.when(F.col("distinct") <= 1, F.lit("zero_variance"))), lambda x: x.isNotNull())
    stats = stats.withColumn("_reasons", reasons)
    clean = stats.where(F.size("_reasons") == 0)
    first = clean.groupBy("_fp").agg(F.min(F.struct("_pos", "feature")).alias("_first"))
    cand = (clean.join(first, "_fp").where(F.col("_first.feature") != F.col("feature"))
            .select("feature", F.col("_first.feature").alias("_twin")))
    a = long.alias("a")
    b = long.alias("b")
    mism = (cand.join(a, F.col("a.feature") == cand.feature)
            .join(b, (F.col("b.feature") == F.col("_twin"))
                  & (F.col("b.tenant") == F.col("a.tenant"))
                  & (F.col("b.project_id") == F.col("a.project_id")))
            .groupBy(cand.feature).agg(F.count_if(~F.col("a.value").eqNullSafe(
                F.col("b.value"))).alias("_mismatch")))
    dups = mism.where(F.col("_mismatch") == 0).select("feature", F.lit(True).alias("_dup"))
    out = stats.join(dups, "feature", "left").withColumn(
        "_reasons", F.when(F.col("_dup"), F.array(F.lit("duplicate_feature_vector")))
        .otherwise(F.col("_reasons")))
    return out.select("feature", "non_null",
                      (1 - F.col("non_null") / F.col("_rows")).alias("missing_rate"),
                      "distinct", (F.size("_reasons") == 0).alias("accepted"),
                      F.array_join("_reasons", "|").alias("reasons"), "_pos") \
        .orderBy("_pos").drop("_pos")


def training_medians(dev: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, median) over non-null development values (linear, so 1,2,3,10 -> 2.5)."""
    q = group_quantiles(long_features(dev, features), ["feature"], "value", [0.5], ["median"])
    return q.select("feature", "median")


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill missing feature values with the given training medians."""
    return df.fillna({f: (0.0 if m is None else float(m)) for f, m in medians.items()})


def class_weights(dev: DataFrame, label_col: str) -> Column:
    """Balanced weight n / (classes * n_class) of each row's class."""
    counts = {r[0]: r[1] for r in dev.groupBy(label_col).count().collect()}
    n = sum(counts.values())
    k = len(CLASSES)
    expr = F.lit(1.0)
    for c, m in counts.items():
        expr = F.when(F.col(label_col) == c, F.lit(n / (k * m))).otherwise(expr)
    return expr


FOREST_DEFAULTS = dict(numTrees=100, maxDepth=8, minInstancesPerNode=1,
                       featureSubsetStrategy="sqrt", subsamplingRate=1.0, impurity="gini",
                       seed=HOLDOUT_SEED, maxBins=64)


def forest_classifier(params: dict | None = None) -> RandomForestClassifier:
    """An untrained forest for rows with _features, _label and _weight."""
    return RandomForestClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight",
                                  probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
                                  **dict(FOREST_DEFAULTS, **(params or {})))


def forest_rows(rows: DataFrame, train: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """``rows`` (features already imputed) with _features, _label and the weight their class has in ``train``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    return assembler.transform(rows).withColumn("_weight", class_weights(train, label_col)) \
        .withColumn("_label", F.col(label_col).cast("double"))


def fit_forest_classifier(dev: DataFrame, features: Sequence[str], label_col: str,
                          params: dict | None = None) -> PipelineModel:
    """Class-weighted random forest on development rows (features already imputed)."""
    train = dev.withColumn("_weight", class_weights(dev, label_col)) \
        .withColumn("_label", F.col(label_col).cast("double"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="keep")
    return Pipeline(stages=[assembler, forest_classifier(params)]).fit(train)


def argmax_class(p0: Column, p1: Column, p2: Column) -> Column:
    """Arg-max class with the lowest class winning ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), F.lit(0)).when(p1 >= p2, F.lit(1))
            .otherwise(F.lit(2)))


def predict_classes(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Probabilities p0..p2 (renormalised to sum 1) and the arg-max class."""
    scored = model.transform(df)
    arr = vector_to_array(F.col("_prob"))
    s = arr[0] + arr[1] + arr[2]
    probs = [F.when(s > 0, arr[i] / s).otherwise(F.lit(1.0 / 3)) for i in range(3)]
    out = scored.select(*keep, *[p.alias(f"p{i}") for i, p in enumerate(probs)])
    return out.withColumn("predicted", argmax_class(F.col("p0"), F.col("p1"), F.col("p2")))


def fit_forest_regressor(dev: DataFrame, features: Sequence[str], label_col: str,
                         params: dict | None = None) -> PipelineModel:
    p = dict(FOREST_DEFAULTS, **(params or {}))
    p.pop("impurity", None)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=label_col,
                                   predictionCol="_pred", **p)
    return Pipeline(stages=[assembler, forest]).fit(dev)


def majority_class(dev: DataFrame, label_col: str) -> int:
    counts = {r[0]: r[1] for r in dev.groupBy(label_col).count().collect()}
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def tenant_model_eligibility(split_rows: DataFrame, label_col: str = "risk_class") -> DataFrame:
    """Per tenant: tune a tenant model, fit it with global settings, or leave it unavailable."""
    def side(name: str) -> list[Column]:
        s = F.col("split") == name
        return [F.count_if(s).alias(f"_{name}_rows"),
                *[F.count_if(s & (F.col(label_col) == c)).alias(f"_{name}_{c}") for c in CLASSES]]
    agg = split_rows.groupBy("tenant").agg(*side("development"), *side("holdout"))
    dev_min = F.least(*[F.col(f"_development_{c}") for c in CLASSES])
    hold_min = F.least(*[F.col(f"_holdout_{c}") for c in CLASSES])
    out = agg.select("tenant", F.col("_development_rows").alias("dev_rows"),
                     dev_min.alias("dev_min_class"),
                     F.col("_holdout_rows").alias("holdout_rows"),
                     hold_min.alias("holdout_min_class"))
    decision = (F.when((F.col("dev_rows") >= 50) & (F.col("dev_min_class") >= 4)
                       & (F.col("holdout_rows") >= 20) & (F.col("holdout_min_class") >= 2),
                       "tune")
                .when((F.col("dev_rows") >= 30) & (F.col("holdout_rows") >= 10)
                      & (F.col("dev_min_class") >= 2) & (F.col("holdout_min_class") >= 2),
                      "global_parameters")
                .otherwise("unavailable"))
    return out.withColumn("decision", decision)
