"""Evaluation of class and regression predictions.

Classification inputs carry ``actual``, ``predicted`` and ``p0``..``p2``.
Every metric takes optional grouping columns ``by`` so one job evaluates
many folds, candidates, bands or bootstrap replicates at once.  Metrics are
computed from confusion counts, so the data-sized work is a single grouped
count; AUC uses distributed average ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import safe_div
from buildrisk.functions.stats import average_ranks, linear_quantiles, ordered_cumulative

CLASSES = (0, 1, 2)


def confusion_counts(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n and, per class c, tp_c, support_c (actual) and count_c (predicted)."""
    by = list(by)
    a, p = F.col("actual"), F.col("predicted")
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CLASSES:
        aggs += [F.count_if((a == c) & (p == c)).alias(f"tp_{c}"),
                 F.count_if(a == c).alias(f"support_{c}"),
                 F.count_if(p == c).alias(f"count_{c}")]
    return pred.groupBy(*by).agg(*aggs) if by else pred.agg(*aggs)


def _zero(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


def class_metric_columns(c: int) -> dict[str, Column]:
    tp, sup, cnt, n = (F.col(f"tp_{c}"), F.col(f"support_{c}"), F.col(f"count_{c}"),
                       F.col("n"))
    fp, fn = cnt - tp, sup - tp
    tn = n - tp - fp - fn
    prec = safe_div(tp, cnt)
    rec = safe_div(tp, sup)
    f1 = safe_div(2 * tp, 2 * tp + fp + fn)
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn, "precision": prec, "recall": rec,
            "f1": f1, "specificity": safe_div(tn, tn + fp), "prevalence": safe_div(sup, n),
            "predicted_share": safe_div(cnt, n), "fnr": safe_div(fn, sup),
            "fpr": safe_div(fp, fp + tn)}


def summary_metrics(conf: DataFrame, by: Sequence[str] = (),
                    selection_weight: float = 0.35) -> DataFrame:
    """Averaged metrics per group from ``confusion_counts``.

    accuracy, balanced_accuracy (mean recall over classes present), macro and
    weighted precision / recall / f1 (undefined = 0), class2_recall (NULL
    without class-2 rows) and the selection score (1-w) macro_f1 + w recall2.
    """
    per = {c: class_metric_columns(c) for c in CLASSES}
    n = F.col("n")
    acc = sum((F.col(f"tp_{c}") for c in CLASSES), F.lit(0)) / n
    present = [F.col(f"support_{c}") > 0 for c in CLASSES]
    bal = (sum((F.when(present[i], _zero(per[c]["recall"])).otherwise(0.0)
                for i, c in enumerate(CLASSES)), F.lit(0.0))
           / sum((pr.cast("int") for pr in present), F.lit(0)))
    cols = {"accuracy": acc, "balanced_accuracy": bal}
    for m in ("precision", "recall", "f1"):
        cols[f"macro_{m}"] = sum((_zero(per[c][m]) for c in CLASSES), F.lit(0.0)) / len(CLASSES)
        cols[f"weighted_{m}"] = sum((_zero(per[c][m]) * F.col(f"support_{c}")
                                     for c in CLASSES), F.lit(0.0)) / n
    cols["class2_recall"] = per[2]["recall"]
    cols["selection_score"] = ((1 - selection_weight) * cols["macro_f1"]
                               + selection_weight * _zero(per[2]["recall"]))
    return conf.select(*by, "n", *[v.alias(k) for k, v in cols.items()])


def probability_losses(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Log loss (p clipped to [1e-15, 1]) and multiclass Brier score per group."""
    by = list(by)
    p_act = (F.when(F.col("actual") == 0, F.col("p0")).when(F.col("actual") == 1, F.col("p1"))
             .otherwise(F.col("p2")))
    ll = -F.log(F.least(F.greatest(p_act, F.lit(1e-15)), F.lit(1.0)))
    brier = sum(((F.col(f"p{c}") - (F.col("actual") == c).cast("double")) ** 2
                 for c in CLASSES), F.lit(0.0))
    aggs = [F.avg(ll).alias("log_loss"), F.avg(brier).alias("brier")]
    return pred.groupBy(*by).agg(*aggs) if by else pred.agg(*aggs)


def one_vs_rest_auc(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and class: AUC of p_c for actual == c, tied scores merged; NULL
    without both outcomes.  Mann-Whitney form on distributed average ranks."""
    by = list(by)
    long = pred.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("cls"), F.col(f"p{c}").alias("score"),
                 (F.col("actual") == c).cast("int").alias("pos")) for c in CLASSES])))
    keys = by + ["cls"]
    ranks = average_ranks(long, keys, "score")
    pos = (long.groupBy(*keys, "score").agg(F.sum("pos").alias("_pos"))
           .join(ranks, keys + ["score"]))
    agg = pos.groupBy(*keys).agg(F.sum(F.col("_pos") * F.col("avg_rank")).alias("_rs"),
                                 F.sum("_pos").alias("_np"), F.sum("cnt").alias("_n"))
    neg = F.col("_n") - F.col("_np")
    auc = F.when((F.col("_np") > 0) & (neg > 0),
                 (F.col("_rs") - F.col("_np") * (F.col("_np") + 1) / 2) / (F.col("_np") * neg))
    return agg.select(*keys, auc.alias("auc"))


def binary_auc(scored: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """AUC of ``score`` for ``label`` (0/1) per group, ties merged, NULL without both."""
    by = list(by)
    ranks = average_ranks(scored, by, score)
    pos = (scored.groupBy(*by, score).agg(F.sum(F.col(label).cast("int")).alias("_pos"))
           .join(ranks, by + [score]))
    agg = pos.groupBy(*by).agg(F.sum(F.col("_pos") * F.col("avg_rank")).alias("_rs"),
                               F.sum("_pos").alias("positives"), F.sum("cnt").alias("points"))
    neg = F.col("points") - F.col("positives")
    auc = F.when((F.col("positives") > 0) & (neg > 0),
                 (F.col("_rs") - F.col("positives") * (F.col("positives") + 1) / 2)
                 / (F.col("positives") * neg))
    return agg.select(*by, "points", "positives", auc.alias("auc"))


def holdout_metrics_long(pred: DataFrame) -> DataFrame:
    """One row per metric and class ('all' for averages): counts, rates, losses, AUC."""
    conf = confusion_counts(pred)
    per_class = []
    for c in CLASSES:
        cols = class_metric_columns(c)
        for m in ("tp", "fp", "fn", "tn", "precision", "recall", "f1"):
            per_class.append(F.struct(F.lit(m).alias("metric"), F.lit(str(c)).alias("class"),
                                      cols[m].cast("double").alias("value")))
    pc = conf.select(F.inline(F.array(*per_class)))
    summ = summary_metrics(conf)
    names = ["accuracy", "balanced_accuracy", "macro_precision", "macro_recall", "macro_f1",
             "weighted_precision", "weighted_recall", "weighted_f1", "class2_recall"]
    sm = summ.select(F.inline(F.array(*[
        F.struct(F.lit(nm).alias("metric"), F.lit("all").alias("class"),
                 F.col(nm).cast("double").alias("value")) for nm in names])))
    losses = probability_losses(pred).select(F.inline(F.array(
        F.struct(F.lit("log_loss").alias("metric"), F.lit("all").alias("class"),
                 F.col("log_loss").alias("value")),
        F.struct(F.lit("brier").alias("metric"), F.lit("all").alias("class"),
                 F.col("brier").alias("value")))))
    auc = one_vs_rest_auc(pred)
    auc_c = auc.select(F.lit("auc").alias("metric"), F.col("cls").cast("string").alias("class"),
                       F.col("auc").alias("value"))
    auc_m = auc.agg(F.avg("auc").alias("value")).select(
        F.lit("macro_auc").alias("metric"), F.lit("all").alias("class"), "value")
    return pc.unionByName(sm).unionByName(losses).unionByName(auc_c).unionByName(auc_m)


def with_confidence(pred: DataFrame) -> DataFrame:
    srt = F.sort_array(F.array("p0", "p1", "p2"))
    return pred.withColumn("confidence", F.greatest("p0", "p1", "p2")) \
        .withColumn("margin", srt[2] - srt[1])


def calibration_error(pred: DataFrame, bins: int = 10) -> DataFrame:
    """Per non-empty confidence bin: rows, mean confidence, accuracy; bin -1 holds
    ECE (in confidence) and MCE (in accuracy) with the total row count."""
    p = with_confidence(pred).withColumn(
        "bin", F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int")) \
        .withColumn("_ok", (F.col("predicted") == F.col("actual")).cast("double"))
    per = p.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"),
                               F.avg("confidence").alias("confidence"),
                               F.avg("_ok").alias("accuracy"))
    gap = F.abs(F.col("accuracy") - F.col("confidence"))
    summary = per.agg(
        F.sum("rows").alias("rows"),
        (F.sum(gap * F.col("rows")) / F.sum("rows")).alias("confidence"),
        F.max(gap).alias("accuracy")).select(F.lit(-1).alias("bin"), "rows", "confidence",
                                             "accuracy")
    return per.unionByName(summary)


def bootstrap_intervals(pred: DataFrame, replicates: int = 1000, seed: int = 42,
                        metrics: Sequence[str] = ("macro_f1", "balanced_accuracy",
                                                  "class2_recall")) -> DataFrame:
    """Percentile intervals by resampling within each actual class.

    Metrics depend only on confusion cells, so resampling n_c rows of class c
    with replacement is one multinomial draw over that class's cells.  The
    draws run on executors, one task slice per range of replicates, and only
    the (replicate, cell) counts are aggregated.
    """
    spark: SparkSession = pred.sparkSession
    cells = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("m"))
    cell_rows = [(r.actual, r.predicted, r.m) for r in cells.collect()]  # at most 9 rows
    schema = "replicate int, actual int, predicted int, m long"

    def draw(batches):
        by_class: dict[int, list[tuple[int, int]]] = {}
        for a, p, m in cell_rows:
            by_class.setdefault(a, []).append((p, m))
        for batch in batches:
            out = []
            for r in batch["replicate"].tolist():
                rng = np.random.default_rng([seed, int(r)])
                for a, cells_a in by_class.items():
                    total = sum(m for _, m in cells_a)
                    counts = rng.multinomial(total, [m / total for _, m in cells_a])
                    out += [(int(r), a, p, int(k)) for (p, _), k in zip(cells_a, counts)]
            yield pd.DataFrame(out, columns=["replicate", "actual", "predicted", "m"])

    reps = spark.range(replicates).select(F.col("id").cast("int").alias("replicate"))
    sampled = reps.mapInPandas(draw, schema)
    weighted = sampled.select("replicate", "actual", "predicted", "m")
    conf = _weighted_confusion(weighted, ["replicate"])
    boot = summary_metrics(conf, ["replicate"])
    point = summary_metrics(confusion_counts(pred))
    # One value per replicate and metric: a replicate-sized table.
    long = boot.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
        for m in metrics]))).where(F.col("v").isNotNull())
    q = long.groupBy("metric").agg(F.percentile("v", [0.025, 0.975]).alias("_q"))
    pts = point.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("point"))
        for m in metrics])))
    out = pts.join(q, "metric", "left").select("metric", "point", F.col("_q")[0].alias("lo"),
                                               F.col("_q")[1].alias("hi"))
    return out


def _weighted_confusion(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    a, p, m = F.col("actual"), F.col("predicted"), F.col("m")
    aggs = [F.sum(m).alias("n")]
    for c in CLASSES:
        aggs += [F.sum(F.when((a == c) & (p == c), m).otherwise(0)).alias(f"tp_{c}"),
                 F.sum(F.when(a == c, m).otherwise(0)).alias(f"support_{c}"),
                 F.sum(F.when(p == c, m).otherwise(0)).alias(f"count_{c}")]
    return cells.groupBy(*by).agg(*aggs)


def duration_band(planned_days: str | Column) -> Column:
    d = F.col(planned_days) if isinstance(planned_days, str) else planned_days
    return (F.when(d.isNull() | (d <= 0), "invalid").when(d < 60, "lt_60")
            .when(d < 365, "lt_365").otherwise("ge_365"))


def subgroup_metrics(pred: DataFrame, band_col: str = "band", min_rows: int = 20,
                     min_class: int = 2) -> DataFrame:
    """Per band: rows, macro-F1, class-2 recall and eligibility."""
    conf = confusion_counts(pred, [band_col])
    summ = summary_metrics(conf, [band_col])
    ok = F.col("n") >= min_rows
    for c in CLASSES:
        ok = ok & (F.col(f"support_{c}") >= min_class)
    return summ.join(conf.select(band_col, ok.alias("eligible")), band_col).select(
        F.col(band_col).alias("band"), F.col("n").alias("rows"), "macro_f1", "class2_recall",
        "eligible")


def precision_recall_curve(scored: DataFrame, score: str = "p2", label: Column | None = None
                           ) -> DataFrame:
    """PR points at each distinct score (descending) and the step-wise average precision."""
    lab = (F.col("actual") == 2) if label is None else label
    per = (scored.groupBy(F.col(score).alias("threshold"))
           .agg(F.sum(lab.cast("int")).alias("_pos"), F.count(F.lit(1)).alias("_n"))
           .withColumn("_g", F.lit(0)).withColumn("_desc", -F.col("threshold")))
    cum = ordered_cumulative(per, ["_g"], "_desc", "_pos") \
        .withColumnRenamed("cum_before", "_pos_before")
    cum = ordered_cumulative(cum, ["_g"], "_desc", "_n") \
        .withColumnRenamed("cum_before", "_n_before")
    total_pos = scored.agg(F.sum(lab.cast("int")).alias("_P")).first()._P
    pts = cum.withColumn("_P", F.lit(total_pos)).select(
        "threshold",
        ((F.col("_pos_before") + F.col("_pos")) / (F.col("_n_before") + F.col("_n")))
        .alias("precision"),
        safe_div(F.col("_pos_before") + F.col("_pos"), "_P").alias("recall"),
        safe_div("_pos", "_P").alias("_dr"))
    ap = pts.agg(F.sum(F.col("_dr") * F.col("precision")).alias("average_precision"))
    rows = pts.select("threshold", "precision", "recall",
                      F.lit(None).cast("double").alias("average_precision"))
    return rows.unionByName(ap.select(F.lit(None).cast("double").alias("threshold"),
                                      F.lit(None).cast("double").alias("precision"),
                                      F.lit(None).cast("double").alias("recall"),
                                      "average_precision"))


SWEEP_THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def threshold_sweep(pred: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS,
                    score: str = "p2", positive_class: int = 2) -> DataFrame:
    """Confusion counts and rates of flagging ``score >= t``; undefined rates are 0."""
    flag = F.col(score) >= F.col("threshold")
    pos = F.col("actual") == positive_class
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    agg = pred.select("*", grid).groupBy("threshold").agg(
        F.count_if(flag & pos).alias("tp"), F.count_if(flag & ~pos).alias("fp"),
        F.count_if(~flag & pos).alias("fn"), F.count_if(~flag & ~pos).alias("tn"))
    def z(x):
        return F.coalesce(x, F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select("threshold", "tp", "fp", "fn", "tn",
                      z(safe_div(tp, tp + fp)).alias("precision"),
                      z(safe_div(tp, tp + fn)).alias("recall"),
                      z(safe_div(fp, fp + tn)).alias("fpr"),
                      z(safe_div(2 * tp, 2 * tp + fp + fn)).alias("f1"),
                      z(safe_div(tp + fp, tp + fp + fn + tn)).alias("flag_rate"))


def regression_metrics(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE, RMSE, R^2, bias, median absolute error and medians per group."""
    by = list(by)
    e = F.col("predicted") - F.col("actual")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.avg(e * e).alias("mse"), F.var_pop("actual").alias("_var"),
            F.avg(e).alias("bias")]
    p = pred.withColumn("_ae", F.abs(e)).withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    agg = p.groupBy(*keys).agg(*aggs)
    for col, name in (("_ae", "median_ae"), ("actual", "median_actual"),
                      ("predicted", "median_predicted")):
        q = linear_quantiles(p.where(F.col(col).isNotNull()), keys, col, [0.5], [name])
        agg = agg.join(q.drop("n"), keys, "left")
    r2 = F.when((F.col("n") >= 2) & (F.col("_var") > 0), 1 - F.col("mse") / F.col("_var"))
    return agg.select(*by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"),
                      "bias", "median_ae", "median_actual", "median_predicted")


def ntile_of_rank(rank0: Column, n: Column, buckets: int) -> Column:
    """Spark/SQL ``ntile`` bucket (1-based) of a 0-based rank among n rows."""
    q = F.floor(n / buckets)
    rem = n % buckets
    big = rem * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1) \
        .otherwise(rem + F.floor((rank0 - big) / q) + 1).cast("int")


def regression_evaluation(pred: DataFrame, order: Sequence[str] = ("tenant", "project_id"),
                          buckets: int = 10) -> DataFrame:
    """Overall row (decile NULL) and one row per decile of the actual value."""
    keyed = pred.withColumn("_o", F.struct("actual", *order)).withColumn("_w", F.lit(1)) \
        .withColumn("_g", F.lit(0))
    ranked = ordered_cumulative(keyed, ["_g"], "_o", "_w")
    n = pred.count()
    dec = ranked.withColumn("decile", ntile_of_rank(F.col("cum_before"), F.lit(n), buckets))
    per = regression_metrics(dec, ["decile"])
    overall = regression_metrics(pred).select(F.lit(None).cast("int").alias("decile"), "*")
    return overall.unionByName(per)


def prediction_profile(pred: DataFrame) -> DataFrame:
    """Per actual class: predicted-class counts and confidence and margin quantiles."""
    p = with_confidence(pred)
    agg = p.groupBy("actual").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("predicted") == c).alias(f"predicted_{c}") for c in CLASSES])
    probs = [0.1, 0.5, 0.9]
    conf = linear_quantiles(p, ["actual"], "confidence", probs,
                            [f"conf_q{q}" for q in (10, 50, 90)]).drop("n")
    marg = linear_quantiles(p, ["actual"], "margin", probs,
                            [f"margin_q{q}" for q in (10, 50, 90)]).drop("n")
    return agg.join(conf, "actual", "left").join(marg, "actual", "left").select(
        "actual", "rows", "predicted_0", "predicted_1", "predicted_2",
        *[f"conf_q{q}" for q in (10, 50, 90)], *[f"margin_q{q}" for q in (10, 50, 90)])


def calibration_slope(pred: DataFrame, min_rows: int = 20, iterations: int = 25) -> DataFrame:
    """Per class: logistic fit of (actual == c) on logit(p_c), p clipped to [1e-6, 1-1e-6].

    Newton / IRLS steps for all classes run together: each step is one
    grouped aggregate of the 2x2 normal equations; only the two parameters
    per class reach the driver.
    """
    eps = 1e-6
    long = pred.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("cls"),
                 F.log(F.least(F.greatest(F.col(f"p{c}"), F.lit(eps)), F.lit(1 - eps))
                       / (1 - F.least(F.greatest(F.col(f"p{c}"), F.lit(eps)),
                                      F.lit(1 - eps)))).alias("x"),
                 (F.col("actual") == c).cast("double").alias("y")) for c in CLASSES])))
    support = {r.cls: (r.n, r.pos) for r in long.groupBy("cls").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).collect()}
    params = {c: [0.0, 1.0] for c in CLASSES}
    fit = [c for c in CLASSES if c in support and support[c][0] >= min_rows
           and 0 < support[c][1] < support[c][0]]
    converged = {c: False for c in CLASSES}
    spark = pred.sparkSession
    for _ in range(iterations if fit else 0):
        pdf = spark.createDataFrame([(c, *params[c]) for c in fit], "cls int, b0 double, b1 double")
        eta = F.col("b0") + F.col("b1") * F.col("x")
        mu = 1 / (1 + F.exp(-eta))
        w = mu * (1 - mu)
        r = F.col("y") - mu
        sums = long.join(F.broadcast(pdf), "cls").groupBy("cls").agg(
            F.sum(w).alias("h00"), F.sum(w * F.col("x")).alias("h01"),
            F.sum(w * F.col("x") * F.col("x")).alias("h11"),
            F.sum(r).alias("g0"), F.sum(r * F.col("x")).alias("g1")).collect()
        moved = 0.0
        for s in sums:
            h = np.array([[s.h00, s.h01], [s.h01, s.h11]])
            g = np.array([s.g0, s.g1])
            try:
                step = np.linalg.solve(h, g).tolist()
            except np.linalg.LinAlgError:
                continue
            params[s.cls] = [params[s.cls][0] + step[0], params[s.cls][1] + step[1]]
            moved = max(moved, *map(abs, step))
            converged[s.cls] = max(map(abs, step)) < 1e-8
        if moved < 1e-8:
            break
    rows = [(c, int(support.get(c, (0, 0))[0]), params[c][1] if c in fit else None,
             params[c][0] if c in fit else None, bool(converged[c]) if c in fit else False)
            for c in CLASSES]
    return spark.createDataFrame(rows, "class int, rows bigint, slope double, intercept double, "
                                       "converged boolean")


def pairwise_auc(pred: DataFrame) -> DataFrame:
    """(measure, rows, auc): how well the probabilities tell each two classes apart.

    ``0_1`` and so on use only rows of these two classes and take the mean of the AUC of both
    probabilities; ``ovo_macro`` is the mean of the pairs.  ``ovr_weighted`` sets each class against
    all others and weights it by its rows.  Without rows of a class that it needs, an AUC is null.
    """
    pairs = [(a, b) for a in CLASSES for b in CLASSES if a < b]
    cases = [(f"{a}_{b}", c, F.col("actual").isin(a, b)) for a, b in pairs for c in (a, b)] + \
        [("ovr_weighted", c, F.lit(True)) for c in CLASSES]
    long = pred.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("measure"), F.lit(c).alias("cls"), F.col(f"p{c}").alias("score"),
        (F.col("actual") == c).cast("int").alias("positive"), used.alias("used")) for name, c, used in cases]))).where("used")
    auc = binary_auc(long, ["measure", "cls"], "score", "positive")
    cell = {(r.measure, r.cls): r for r in auc.collect()}  # nine rows
    total = pred.count()

    def of(name: str, c: int):
        return cell[name, c].auc if (name, c) in cell else None

    def mean(values: list, weights: list) -> float | None:
        return None if None in values else sum(v * w for v, w in zip(values, weights)) / sum(weights)

    rows = [(f"{a}_{b}", cell[f"{a}_{b}", a].points if (f"{a}_{b}", a) in cell else 0,
             mean([of(f"{a}_{b}", a), of(f"{a}_{b}", b)], [1, 1])) for a, b in pairs]
    rows.append(("ovo_macro", total, mean([r[2] for r in rows], [1] * len(rows))))
    rows.append(("ovr_weighted", total, mean([of("ovr_weighted", c) for c in CLASSES], [
        cell["ovr_weighted", c].positives if total else 1 for c in CLASSES])))
    return pred.sparkSession.createDataFrame(rows, "measure string, rows bigint, auc double")
