"""Jobs: expected spend curves, their fits, held-out errors and fast/slow spend signals.

Every job starts from the cumulative spend curve points of the burn chain,
saved once per job to the checkpoint folder because the quantile, fitting and
scoring steps re-read them.  Fits see only training items (the MD5 item
split); the leaderboard and signals score the held-out items.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.functions.columns import le_band
from buildrisk.functions.special import beta_cdf
from buildrisk.operators import curve_fits as CF
from buildrisk.operators import curves as CV
from buildrisk.operators import evaluation as EV
from buildrisk.plans import burn as BP
from buildrisk.plans import common as C
from buildrisk.sources.workspace import run_dir


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve points with non-null y, saved for re-reading."""
    return C.materialize(CV.curve_xy(BP.curve_points(spark, data_dir)))


def _train(pts: DataFrame) -> DataFrame:
    return pts.where(F.col("train_split") == "train")


def elapsed_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.elapsed_percentile_bands(points(spark, data_dir))


def stratified_median_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.stratified_median_curves(points(spark, data_dir))


def approximate_elapsed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.approximate_elapsed_bands(CV.curve_xy(BP.curve_points(spark, data_dir)))


def _empirical(pts: DataFrame) -> list[tuple[float, float]]:
    return CV.empirical_knots(CV.anchored_medians(_train(pts)))


def empirical_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored, clipped, running-maximum bin medians of training points."""
    knots = _empirical(points(spark, data_dir))
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(knots)],
                                 "knot int, x double, y double")


def isotonic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted isotonic fit of the anchored bin medians (weights = points per bin)."""
    knots = CV.anchored_medians(_train(points(spark, data_dir)))
    fitted = CV.isotonic_fit(knots)
    return spark.createDataFrame(
        [(i, x, float(f), int(w)) for i, ((x, _, w), f) in enumerate(zip(knots, fitted))],
        "knot int, x double, fitted_y double, weight bigint")


def count_band(clusters: str) -> Column:
    """Band of an item by its number of payment clusters."""
    return le_band(clusters, (3, 6, 12))


def beta_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta CDF curves fitted globally and per item-duration band, small bands falling back."""
    return banded_beta_fits(points(spark, data_dir), CV.duration_band("item_modeled_days"))


def cluster_band_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta CDF curves fitted globally and per band of payment clusters, small bands falling back."""
    return banded_beta_fits(points(spark, data_dir), count_band("cluster_count"))


def banded_beta_fits(pts: DataFrame, band: Column, min_points: int = 40) -> DataFrame:
    """A Beta CDF curve for all training points and one for each band with ``min_points`` of them."""
    spark = pts.sparkSession
    train = _train(pts).select(CV.clip("x", 1e-9, 1 - 1e-9).alias("x"), CV.clip("y", 0.0, 1.0).alias("y"),
                               band.alias("band"))
    grouped = train.select(F.lit("global").alias("group_name"), "x", "y").unionByName(
        train.select(F.col("band").alias("group_name"), "x", "y"))
    stats = CF.point_statistics(grouped)
    cells = C.materialize(CF.cell_sums(stats))
    counts = {r.group_name: int(r.n) for r in
              cells.groupBy("group_name").agg(F.sum("cnt").alias("n")).collect()}
    big = [g for g, n in counts.items() if g == "global" or n >= min_points]
    fits = CF.fit_family(stats, CF.BETA, groups=big, cells=cells)
    rows = []
    glob = fits.get("global")
    for g in sorted(counts):
        if g in fits:
            (a, b), mse, n = fits[g]
            rows.append((g, n, float(a), float(b), float(mse), False))
        elif glob is not None:
            a, b = glob[0]
            rows.append((g, counts[g], float(a), float(b), None, True))
    out = spark.createDataFrame(
        rows, "group_name string, points bigint, alpha double, beta double, mse double, "
              "fallback boolean")
    # Fallback bands: their own mse under the global parameters, one aggregation.
    fb = [(g, a, b) for g, _, a, b, mse, f in rows if f]
    if fb:
        params = spark.createDataFrame(fb, "group_name string, a double, b double")
        scored = stats.join(F.broadcast(params), "group_name").select(
            "group_name", "cnt", "sy", "syy", beta_cdf(F.col("x"), F.col("a"), F.col("b"))
            .alias("f"))
        mse = scored.groupBy("group_name").agg(
            (F.sum(F.col("f") * F.col("f") * F.col("cnt") - 2 * F.col("f") * F.col("sy")
                   + F.col("syy")) / F.sum("cnt")).alias("_mse"))
        out = out.join(mse, "group_name", "left").select(
            "group_name", "points", "alpha", "beta", F.coalesce("mse", "_mse").alias("mse"),
            "fallback")
    return out


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded least-squares logistic, Gompertz and power curves on training points."""
    train = _train(points(spark, data_dir)).select(
        F.lit("all").alias("group_name"), "x", CV.clip("y", 0.0, 1.0).alias("y"))
    stats = CF.point_statistics(train)
    cells = C.materialize(CF.cell_sums(stats))
    rows = []
    for fam in (CF.LOGISTIC, CF.GOMPERTZ, CF.POWER):
        fit = CF.fit_family(stats, fam, cells=cells).get("all")
        if fit is not None:
            rows.append((fam.name, [float(v) for v in fit[0]], float(fit[1])))
    return spark.createDataFrame(rows, "family string, params array<double>, mse double")


def _polynomial_fits(pts: DataFrame) -> list[dict]:
    return CV.anchored_polynomial_fits(_train(pts))


def anchored_polynomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = _polynomial_fits(points(spark, data_dir))
    return spark.createDataFrame(
        [(f["degree"], f["coefficients"], f["train_rmse"], f["clip_share"], f["drops"],
          f["chosen"]) for f in fits],
        "degree int, coefficients array<double>, train_rmse double, clip_share double, "
        "drops int, chosen boolean")


def _chosen(fits: list[dict]) -> list[float]:
    return next(f["coefficients"] for f in fits if f["chosen"])


def curve_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the linear, empirical and polynomial curves on test items."""
    pts = points(spark, data_dir)
    emp = _empirical(pts)
    poly = _chosen(_polynomial_fits(pts))
    test = pts.where(F.col("train_split") == "test")
    actual = CV.clip("y", 0.0, 1.0)
    preds = F.array(
        F.struct(F.lit("linear").alias("model"), CV.clip("x", 0.0, 1.0).alias("prediction")),
        F.struct(F.lit("empirical").alias("model"),
                 CV.clip(CV.piecewise_linear(emp, "x"), 0.0, 1.0).alias("prediction")),
        F.struct(F.lit("polynomial").alias("model"),
                 CV.clip(CV.polynomial_expr(poly, "x"), 0.0, 1.0).alias("prediction")))
    scored = test.select(actual.alias("actual"), F.inline(preds))
    return CV.rank_models(CV.error_summary(scored, ["model"]))


def _residuals(pts: DataFrame) -> DataFrame:
    """Per point: empirical and polynomial residuals of clipped y against clipped curves."""
    emp = _empirical(pts)
    poly = _chosen(_polynomial_fits(pts))
    y = CV.clip("y", 0.0, 1.0)
    return pts.select(
        *CV.POINT_KEY,
        (y - CV.clip(CV.piecewise_linear(emp, "x"), 0.0, 1.0)).alias("empirical"),
        (y - CV.clip(CV.polynomial_expr(poly, "x"), 0.0, 1.0)).alias("polynomial"))


def proxy_label(residual: str, t: float = 0.15):
    r = F.col(residual)
    return F.when(r > t, "fast").when(r < -t, "slow").otherwise("normal")


def spend_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast / slow / normal label of each point against the chosen polynomial curve."""
    res = _residuals(points(spark, data_dir))
    return res.select("tenant", "item_id", F.col("cluster_seq").cast("int"),
                      F.col("polynomial").alias("residual"),
                      proxy_label("polynomial").alias("label"))


SIGNAL_THRESHOLDS = (0.10, 0.15, 0.25)


def spend_position_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast and slow flags from both models at three thresholds, and their overlap."""
    res = _residuals(points(spark, data_dir))
    grid = F.inline(F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(s).alias("side"))
                              for t in SIGNAL_THRESHOLDS for s in ("fast", "slow")]))
    g = res.select("empirical", "polynomial", grid)

    def flag(c: str):
        return F.when(F.col("side") == "fast", F.col(c) > F.col("threshold")) \
            .otherwise(F.col(c) < -F.col("threshold"))

    e, p = flag("empirical"), flag("polynomial")
    return g.groupBy("threshold", "side").agg(
        F.count_if(e & ~p).alias("empirical_only"), F.count_if(p & ~e).alias("polynomial_only"),
        F.count_if(e & p).alias("both"), F.count_if(e | p).alias("either"))


def proxy_signal_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each model's residual for points the proxy labels call fast or slow."""
    res = _residuals(points(spark, data_dir))
    labels = res.select(*CV.POINT_KEY, proxy_label("polynomial").alias("label"))
    j = res.join(labels, CV.POINT_KEY)
    long = j.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(sig).alias("signal"),
                 (F.col(m) if sig == "fast" else -F.col(m)).alias("score"),
                 (F.col("label") == sig).cast("int").alias("positive"))
        for m in ("empirical", "polynomial") for sig in ("fast", "slow")])))
    out = EV.binary_auc(long, ["model", "signal"], "score", "positive")
    return out.select("model", "signal", F.col("points").cast("long"),
                      F.col("positives").cast("long"), "auc")


SWEEP_THRESHOLDS = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4)


def _beta_prediction(fits: DataFrame, band: Column | None = None) -> Column:
    """The curve of each point's band, or the global one without a band or a fit for it."""
    known = {r.group_name: (r.alpha, r.beta) for r in fits.collect()}  # a handful of bands
    params = [F.lit(v) for v in known["global"]]
    for name, values in known.items() if band is not None else ():
        params = [F.when(band == name, F.lit(v)).otherwise(p) for v, p in zip(values, params)]
    return beta_cdf(CV.clip("x", 1e-9, 1 - 1e-9), *params)


def proxy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each curve model's residual finds fast and slow points, at fixed thresholds."""
    pts = points(spark, data_dir)
    train, test = _train(pts), pts.where(F.col("train_split") == "test")
    if train.isEmpty():
        return threshold_counts(spark.createDataFrame([], "model string, residual double, label string"))
    duration, clusters = CV.duration_band("item_modeled_days"), count_band("cluster_count")
    by_duration = C.materialize(banded_beta_fits(pts, duration))
    curves = {"linear": F.col("x"), "empirical": CV.piecewise_linear(_empirical(pts), "x"),
              "beta_global": _beta_prediction(by_duration), "beta_duration": _beta_prediction(by_duration, duration),
              "beta_clusters": _beta_prediction(banded_beta_fits(pts, clusters), clusters)}
    y = CV.clip("y", 0.0, 1.0)
    expected = CV.clip(CV.polynomial_expr(_chosen(_polynomial_fits(pts)), "x"), 0.0, 1.0)
    scored = test.withColumn("polynomial", y - expected).select(
        proxy_label("polynomial").alias("label"), *[(y - CV.clip(c, 0.0, 1.0)).alias(m) for m, c in curves.items()])
    return threshold_counts(scored.select("label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("residual")) for m in curves]))))


def threshold_counts(scored: DataFrame) -> DataFrame:
    """Confusion counts and rates per model, signal and threshold, from (model, residual, label)."""
    cells = [(signal, t, (F.col("residual") if signal == "fast" else -F.col("residual")) >= t)
             for signal in ("fast", "slow") for t in SWEEP_THRESHOLDS]
    sums = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == s).alias(s) for s in ("fast", "slow")],
        *[F.count_if(flag).alias(f"flagged{k}") for k, (_, _, flag) in enumerate(cells)],
        *[F.count_if(flag & (F.col("label") == s)).alias(f"tp{k}") for k, (s, _, flag) in enumerate(cells)])
    rows = sums.select("model", "n", F.inline(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.lit(t).alias("threshold"), F.col(f"flagged{k}").alias("flagged"),
                 F.col(f"tp{k}").alias("tp"), F.col(s).alias("positives")) for k, (s, t, _) in enumerate(cells)])))
    rows = rows.withColumn("fp", F.col("flagged") - F.col("tp")).withColumn("fn", F.col("positives") - F.col("tp")) \
        .withColumn("tn", F.col("n") - F.col("positives") - F.col("fp"))

    def rate(part: str, whole: Column) -> Column:
        return F.when(whole > 0, F.col(part) / whole).otherwise(0.0)

    return rows.select("model", "signal", "threshold", "flagged", "tp", "fp", "fn", "tn",
                       rate("tp", F.col("flagged")).alias("precision"), rate("tp", F.col("positives")).alias("recall"),
                       rate("fp", F.col("fp") + F.col("tn")).alias("fpr"))


def per_series_curve_fit(spark: SparkSession, data_dir: str, min_points: int = 4,
                         max_points: int = 80) -> DataFrame:
    """Per item with 4 to 80 points: running-maximum curve, Beta CDF fit, MSE and MAE.

    A series has at most ``max_points`` points, so it is packed into one row, and each task fits
    many series at once.
    """
    pts = points(spark, data_dir)
    sizes = pts.groupBy(*CV.SERIES).count().where(
        (F.col("count") >= min_points) & (F.col("count") <= max_points))
    series = pts.join(sizes.select(*CV.SERIES), CV.SERIES, "left_semi").groupBy(*CV.SERIES).agg(
        F.first("train_split").alias("train_split"),
        F.sort_array(F.collect_list(F.struct("cluster_seq", "x", "y"))).alias("p"))

    def fit(batches):
        for b in batches:
            if not len(b):
                continue
            counts = b["x"].map(len).to_numpy()
            x = np.clip(np.concatenate(b["x"].to_list()), 1e-9, 1 - 1e-9)
            y = np.concatenate([np.maximum.accumulate(np.clip(v, 0.0, 1.0)) for v in b["y"]])
            params, mse, fitted = CF.fit_beta_curves(x, y, counts)
            mae = np.add.reduceat(np.abs(fitted - y), np.cumsum(counts) - counts) / counts
            yield b[[*CV.SERIES, "train_split"]].assign(
                points=counts, alpha=params[:, 0], beta=params[:, 1], mse=mse, mae=mae)

    return series.select(*CV.SERIES, "train_split", F.col("p.x").alias("x"), F.col("p.y").alias("y")).mapInPandas(
        fit, "tenant string, item_id bigint, train_split string, points bigint, "
             "alpha double, beta double, mse double, mae double")


def slug(name: str) -> str:
    """Lower-case, runs of characters other than a-z and 0-9 to '_', trimmed of '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def slug_col(c: str):
    return F.regexp_replace(F.regexp_replace(F.lower(F.col(c)), "[^a-z0-9]+", "_"),
                            "^_+|_+$", "")


def tenant_curve_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curve points as one CSV folder per tenant slug plus a pooled ``all`` folder.

    The points are written once partitioned by slug; each ``slug=<name>`` folder
    made by this run is then renamed to ``<name>``.  Returns rows written per folder.
    """
    curve = C.materialize(BP.curve_points(spark, data_dir).withColumn("slug", slug_col("tenant")))
    out = run_dir(spark, "tenant_curve_export")
    curve.drop("slug").write.mode("errorifexists").option("header", True).csv(f"{out}/all")
    curve.write.mode("errorifexists").option("header", True).partitionBy("slug") \
        .csv(f"{out}/_by_slug")
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(f"{out}/_by_slug")
    fs = base.getFileSystem(conf)
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("slug="):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{out}/{name[5:]}"))
    counts = curve.groupBy("slug").agg(F.count(F.lit(1)).alias("rows"))
    pooled = curve.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("all").alias("slug"),
                                                                 "rows")
    return counts.unionByName(pooled)
