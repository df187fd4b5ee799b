"""Data-quality and distribution profiles of the ERP tables and labels.

Every profile is one or two grouped aggregations.  Wide per-column profiles
are computed in one scan per table (one aggregate expression per column)
and only the small aggregated result is unpivoted to long rows; value-level
profiles unpivot to (column, value) and aggregate with map-side combine, so
hot values never gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import fractional_days, safe_div
from buildrisk.functions.stats import (global_linear_quantiles, group_quantiles,
                                       rollup_linear_quantiles)

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _is_numeric(t: str) -> bool:
    return t in NUMERIC_TYPES or t.startswith("decimal")


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or text that is empty or only white space."""
    dtype = dict(df.dtypes)[c]
    m = F.col(c).isNull()
    if dtype == "string":
        m = m | F.col(c).rlike(r"^\s*$")
    return m


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    if dtype.startswith("timestamp"):
        return F.col(c).cast("string")  # with the fraction of a second, where there is one
    return F.col(c).cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, missing, missing_share, exact distinct, top value."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(~is_missing(df, c), _as_text(df, c)).alias("value"))
            for c in cols])))
        vc = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        present = F.col("value").isNotNull()
        agg = vc.groupBy("column_name").agg(
            F.sum("cnt").alias("rows"),
            F.coalesce(F.sum(F.when(~present, F.col("cnt"))), F.lit(0)).alias("missing"),
            F.count("value").alias("distinct"),
            F.min(F.when(present, F.struct((-F.col("cnt")).alias("n"),
                                           F.col("value").alias("v")))).alias("_top"))
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "column_name", "rows", "missing",
            (F.col("missing") / F.col("rows")).alias("missing_share"), "distinct",
            F.col("_top.v").alias("top_value"), (-F.col("_top.n")).alias("top_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RANGE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def range_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Range and quantiles of every numeric and timestamp column."""
    num_parts, ts_parts = [], []
    for name, df in tables.items():
        nums = [c for c, t in df.dtypes if _is_numeric(t)]
        tss = [c for c, t in df.dtypes if t.startswith("timestamp")]
        if nums:
            num_parts.append(df.select(F.inline(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(c).cast("double").alias("x")) for c in nums]))))
        if tss:
            epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            ts_parts.append(df.select(F.inline(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         (F.timestamp_diff("MICROSECOND", epoch, F.col(c))
                          if dict(df.dtypes)[c] == "timestamp_ntz"
                          else F.unix_micros(F.col(c))).alias("x"))
                for c in tss]))))
    keys = ["table_name", "column_name"]
    nl = num_parts[0]
    for p in num_parts[1:]:
        nl = nl.unionByName(p)
    x = F.col("x")
    num = nl.groupBy(*keys).agg(
        F.count(x).alias("present"), F.count_if(x.isNull()).alias("missing"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.sum(x).alias("sum"),
        F.avg(x).alias("mean"))
    qnames = ["q05", "q25", "q50", "q75", "q95"]
    q = group_quantiles(nl, keys, "x", list(RANGE_QUANTILES), qnames).drop("n")
    num = num.join(q, keys, "left").select(*keys, "present", "missing", "min",
                     *qnames, "max", "sum", "mean",
                     *[F.lit(None).cast("string").alias(c) for c in
                       ["date_min", "date_q1", "date_q2", "date_q3", "date_max"]])
    tl = ts_parts[0]
    for p in ts_parts[1:]:
        tl = tl.unionByName(p)
    counts = tl.groupBy(*keys).agg(F.count(x).alias("present"),
                                   F.count_if(x.isNull()).alias("missing"),
                                   F.min(x).alias("_min"), F.max(x).alias("_max"))
    kth = group_quantiles(tl, keys, "x", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"], how="next").drop("n")

    def text(c: str) -> Column:
        ts = F.timestamp_add("MICROSECOND", F.col(c).cast("long"),
                             F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    ts = counts.join(kth, keys, "left").select(
        *keys, "present", "missing",
        *[F.lit(None).cast("double").alias(c) for c in
          ["min", "q05", "q25", "q50", "q75", "q95", "max", "sum", "mean"]],
        text("_min").alias("date_min"), text("_q1").alias("date_q1"),
        text("_q2").alias("date_q2"), text("_q3").alias("date_q3"),
        text("_max").alias("date_max"))
    return num.unionByName(ts)


def missingness_by_tenant(tables: dict[str, DataFrame], min_rows: int = 50,
                          min_gap: float = 0.15) -> DataFrame:
    """Per (table, column): the tenant whose missing rate stands out most."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "tenant"]
        agg = df.groupBy("tenant").agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(is_missing(df, c)).alias(f"m_{i}") for i, c in enumerate(cols)])
        long = agg.select("tenant", "_rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("_miss"))
            for i, c in enumerate(cols)])))
        parts.append(long.withColumn("table_name", F.lit(name)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    keys = ["table_name", "column_name"]
    overall = Window.partitionBy(*keys)
    rated = (long.withColumn("overall_rate", F.sum("_miss").over(overall)
                             / F.sum("_rows").over(overall))
             .withColumn("tenant_rate", F.col("_miss") / F.col("_rows")))
    cand = rated.where((F.col("_rows") >= min_rows) & (F.col("_miss") > 0)
                       & (F.abs(F.col("tenant_rate") - F.col("overall_rate")) >= min_gap))
    best = cand.groupBy(*keys).agg(F.min(F.struct(
        (-F.col("tenant_rate")).alias("r"), F.col("tenant").alias("t"),
        F.col("overall_rate").alias("o"))).alias("_b"))
    return best.select(*keys, F.col("_b.t").alias("tenant"),
                       (-F.col("_b.r")).alias("tenant_rate"), F.col("_b.o").alias("overall_rate"))


def co_missingness(tables: dict[str, DataFrame], top: int = 3) -> DataFrame:
    """For each column A, the ``top`` columns B most often NULL in the same rows as A."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        pattern = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                           lambda x: x.isNotNull())
        pats = df.select(pattern.alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
        pairs = (pats.select(F.explode("_p").alias("column_a"), "_p", "_n")
                 .select("column_a", F.explode("_p").alias("column_b"), "_n")
                 .where(F.col("column_a") != F.col("column_b")))
        parts.append(pairs.groupBy("column_a", "column_b")
                     .agg(F.sum("_n").alias("both_missing"))
                     .withColumn("table_name", F.lit(name)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    w = Window.partitionBy("table_name", "column_a").orderBy(F.col("both_missing").desc(),
                                                             "column_b")
    return (allp.where(F.col("both_missing") > 0).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("table_name", "column_a", F.col("rank").cast("int"), "column_b",
                    "both_missing"))


def duplicate_profile(tables: dict[str, DataFrame],
                      keys: dict[str, Sequence[str]]) -> DataFrame:
    """Duplicate groups and surplus rows per table on whole rows and on the entity key."""
    parts = []
    for name, df in tables.items():
        for basis, cols in (("row", df.columns), ("key", list(keys[name]))):
            g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            parts.append(g.agg(F.count(F.lit(1)).alias("groups"),
                               F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("surplus"))
                         .select(F.lit(name).alias("table_name"), F.lit(basis).alias("basis"),
                                 "groups", "surplus"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_consistency_checks(details: DataFrame, contracts: DataFrame,
                               estimates: DataFrame, containers: DataFrame) -> DataFrame:
    """Pass/fail counts of arithmetic and date-order rules where their inputs are present."""
    amount = details.where(F.col("amount").isNotNull() & F.col("quantity").isNotNull()
                           & F.col("billing_rate").isNotNull()).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.abs(F.col("amount") - F.col("quantity") * F.col("billing_rate")) <= 0.01)
        .alias("passed")).select(F.lit("amount_eq_qty_rate").alias("rule"), "*",
                                 *[F.lit(None).cast("double").alias(c) for c in
                                   ["min_diff", "median_diff", "max_diff", "mean_diff"]])

    def date_rule(df: DataFrame, rule: str, start: str, end: str) -> DataFrame:
        d = fractional_days(end, start)
        rows = df.where(F.col(start).isNotNull() & F.col(end).isNotNull()) \
            .select(F.lit(rule).alias("rule"), d.alias("_d"), F.col(start).alias("_s"),
                    F.col(end).alias("_e"))
        agg = rows.groupBy("rule").agg(
            F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_e") >= F.col("_s"))
            .alias("passed"), F.min("_d").alias("min_diff"), F.max("_d").alias("max_diff"),
            F.avg("_d").alias("mean_diff"))
        med = group_quantiles(rows, ["rule"], "_d", [0.5], ["median_diff"]).drop("n")
        base = df.sparkSession.createDataFrame([(rule,)], "rule string")
        return base.join(agg, "rule", "left").join(med, "rule", "left").fillna(
            0, subset=["checked", "passed"]).select(
            "rule", "checked", "passed", "min_diff", "median_diff", "max_diff", "mean_diff")
    out = (amount.unionByName(date_rule(contracts, "contract_dates_ordered", "start_dt",
                                        "closure_dt"))
           .unionByName(date_rule(estimates, "estimate_dates_ordered", "from_date", "to_date"))
           .unionByName(date_rule(containers, "phase_dates_ordered", "phase_start",
                                  "phase_end")))
    return out.select("rule", "checked", "passed",
                      (F.col("checked") - F.col("passed")).alias("failed"), "min_diff",
                      "median_diff", "max_diff", "mean_diff")


def grain_profile(facts: DataFrame) -> DataFrame:
    """Distinct entity counts per tenant and overall, items per contract, pay apps per item."""
    # Each count falls into its tenant's share, so the overall row adds up those of the tenants.
    tree = facts.groupBy("tenant", "project_id", "contract_id", "item_id").agg(F.sum("amount").alias("_amount")) \
        .groupBy("tenant").agg(
            F.count_distinct("project_id").alias("projects"), F.count_distinct("contract_id").alias("contracts"),
            F.count_distinct("item_id").alias("items"), F.sum("_amount").alias("billed_total"))
    item_pe = facts.select("tenant", "item_id", "pe_id").distinct()
    postings, estimates = (
        rows.select("tenant", key).distinct().groupBy("tenant").agg(F.count(key).alias(name))
        for rows, key, name in ((facts, "w_posting_id", "postings"), (item_pe, "pe_id", "estimates")))
    main = tree.join(postings, "tenant").join(estimates, "tenant").rollup("tenant").agg(*[
        F.sum(c).alias(c) for c in ("projects", "contracts", "items", "postings", "estimates", "billed_total")])
    per_item = item_pe.groupBy("tenant", "item_id").agg(F.count("pe_id").alias("_pe"))
    mx = per_item.rollup("tenant").agg(F.max("_pe").alias("max_pe_per_item"))
    med = rollup_linear_quantiles(per_item, "tenant", "_pe", [0.5], ["median_pe_per_item"])
    pe = mx.alias("a").join(med.alias("b"), F.col("a.tenant").eqNullSafe(F.col("b.tenant"))
                            & (F.col("a.tenant").isNull() == F.col("b._overall"))) \
        .select("a.tenant", "median_pe_per_item", "max_pe_per_item")
    j = main.alias("m").join(pe.alias("p"), F.col("m.tenant").eqNullSafe(F.col("p.tenant")))
    return j.select("m.tenant", "projects", "contracts", "items", "postings", "estimates",
                    (F.col("items") / F.col("contracts")).alias("items_per_contract"),
                    "median_pe_per_item", "max_pe_per_item",
                    F.col("billed_total").cast("decimal(38,8)").alias("billed_total"))


def approximate_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Per table, bigint column and tenant: exact rows and HyperLogLog++ distinct counts."""
    parts = []
    for name, df in tables.items():
        cols = [c for c, t in df.dtypes if t == "bigint"]
        agg = df.groupBy("tenant").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.approx_count_distinct(c, rsd).alias(f"d_{i}") for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(name).alias("table_name"), "tenant", "rows", F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"d_{i}").alias("approx_distinct"))
                      for i, c in enumerate(cols)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "tenant", "rows", "approx_distinct")


def approximate_amount_quantiles(details: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tenant: rows with an amount and approximate 1/10/50/90/99th percentiles."""
    a = F.col("amount").cast("double")
    agg = details.where(a.isNotNull()).groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(a, [0.01, 0.1, 0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("tenant", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(
        ["q01", "q10", "q50", "q90", "q99"])])


TOP_K_SALT = 64


def top_payment_rows(facts: DataFrame, k: int = 20) -> DataFrame:
    """Per tenant, the k largest positive and k most negative payment rows.

    Candidates are first cut to the top k inside salted sub-groups, so a
    tenant holding most rows never sorts in one task; the global top k of a
    group is always among its sub-groups' top k.
    """
    rows = facts.select("tenant", "project_id", "item_id", "w_posting_id", "pe_id", "amount",
                        F.when(F.col("amount") > 0, "positive")
                        .when(F.col("amount") < 0, "negative").alias("side")) \
        .where(F.col("side").isNotNull())
    order = [F.when(F.col("side") == "positive", -F.col("amount")).otherwise(F.col("amount")),
             F.col("w_posting_id"), F.col("item_id"), F.col("pe_id"), F.col("project_id")]
    salt = F.pmod(F.xxhash64("w_posting_id", "item_id", "pe_id"), F.lit(TOP_K_SALT))
    local = Window.partitionBy("tenant", "side", "_salt").orderBy(*order)
    cand = (rows.withColumn("_salt", salt).withColumn("_r", F.row_number().over(local))
            .where(F.col("_r") <= k))
    final = Window.partitionBy("tenant", "side").orderBy(*order)
    return (cand.withColumn("rank", F.row_number().over(final).cast("int"))
            .where(F.col("rank") <= k)
            .select("tenant", "side", "rank", "project_id", "item_id", "w_posting_id", "pe_id",
                    "amount"))


TARGET_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def target_distribution(values: DataFrame) -> DataFrame:
    """Moments, quantiles and tails per target and tenant, plus an all-tenant row.

    ``values`` has (target, tenant, value) with non-null values.
    """
    v = F.col("value")
    agg = values.rollup("target", "tenant").agg(
        F.grouping("target").alias("_g"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"), F.skewness(v).alias("skew"),
        F.kurtosis(v).alias("kurtosis"),
        F.count_if(v > 100).alias("above_100"), F.count_if(v < -50).alias("below_minus_50"))
    qn = ["q01", "q25", "q50", "q75", "q99"]
    per = group_quantiles(values, ["target", "tenant"], "value", list(TARGET_QUANTILES), qn) \
        .drop("n")
    allq = group_quantiles(values, ["target"], "value", list(TARGET_QUANTILES), qn).drop("n") \
        .withColumn("tenant", F.lit(None).cast("string"))
    q = per.unionByName(allq)
    a = agg.where(F.col("_g") == 0)
    return a.alias("a").join(q.alias("q"), (F.col("a.target") == F.col("q.target"))
                             & F.col("a.tenant").eqNullSafe(F.col("q.tenant"))).select(
        "a.target", "a.tenant", "n", "mean", "stddev", "skew", "kurtosis", *qn,
        "above_100", "below_minus_50")


def trimmed_histogram(values: DataFrame, col: str, bins: int = 20, lo_q: float = 0.01,
                      hi_q: float = 0.99) -> DataFrame:
    """Equal-width histogram of ``col`` within its [lo_q, hi_q] linear quantiles.

    Left-closed bins, the last closed; every bin 0..bins-1 is returned.
    """
    x = F.col(col)
    lo, hi = global_linear_quantiles(values.where(x.isNotNull()), col, [lo_q, hi_q])
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    bounds = spark.createDataFrame([(float(lo), float(hi))], "_lo double, _hi double")
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (values.where(x.isNotNull())
              .withColumn("_lo", F.lit(float(lo))).withColumn("_hi", F.lit(float(hi)))
              .where((x >= F.col("_lo")) & (x <= F.col("_hi")))
              .withColumn("bin", F.when(width > 0, F.least(F.floor((x - F.col("_lo")) / width),
                                                            F.lit(bins - 1))).otherwise(0)
                          .cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                         .alias("bin"))
    return (grid.join(binned, "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * width).alias("lo"),
                    F.when(F.col("bin") == bins - 1, F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("count", F.lit(0)).alias("count")))


def tenant_risk_summary(delay: DataFrame, overrun: DataFrame) -> DataFrame:
    """Per tenant and overall: how many paid projects ran late or over budget, and by how much."""
    j = delay.select("tenant", "project_id", "percent_delayed").join(
        overrun.select("tenant", "project_id", "percent_overrun"), ["tenant", "project_id"],
        "left")
    d, o = F.col("percent_delayed"), F.col("percent_overrun")
    both = d.isNotNull() & o.isNotNull()
    agg = j.rollup("tenant").agg(
        F.count(F.lit(1)).alias("projects"), F.count(d).alias("labelled"),
        F.count_if(d > 0).alias("_late"),
        F.count(o).alias("overrun_labelled"), F.count_if(o > 0).alias("_over"),
        F.count_if(both).alias("_both"),
        F.count_if(both & (d > 0) & (o > 0)).alias("_both_pos"))
    md = rollup_linear_quantiles(j.where(d.isNotNull()), "tenant", "percent_delayed", [0.5],
                                 ["median_delay"])
    mo = rollup_linear_quantiles(j.where(o.isNotNull()), "tenant", "percent_overrun", [0.5],
                                 ["median_overrun"])

    def attach(left, right, col):
        return left.alias("l").join(
            right.alias("r"), F.col("l.tenant").eqNullSafe(F.col("r.tenant"))
            & (F.col("l.tenant").isNull() == F.col("r._overall")), "left") \
            .select("l.*", f"r.{col}")

    agg = attach(attach(agg, md, "median_delay"), mo, "median_overrun")
    return agg.select("tenant", "projects", "labelled",
                      safe_div("_late", "labelled").alias("delayed_share"), "median_delay",
                      "overrun_labelled", safe_div("_over", "overrun_labelled")
                      .alias("overrun_share"), "median_overrun",
                      safe_div("_both_pos", "_both").alias("both_share"))


def feature_label_reconciliation(feature_keys: DataFrame, labels: DataFrame) -> DataFrame:
    """Matched, feature-only and label-only keys per tenant and overall, by class."""
    f = feature_keys.select("tenant", "project_id").distinct().withColumn("_f", F.lit(True))
    lab = (labels.where(F.col("risk_class").isNotNull())
           .select("tenant", "project_id", "risk_class").withColumn("_l", F.lit(True)))
    j = f.join(lab, ["tenant", "project_id"], "full_outer")
    m = F.col("_f").isNotNull() & F.col("_l").isNotNull()
    agg = j.rollup("tenant").agg(
        F.count_if(m).alias("matched"),
        F.count_if(F.col("_f").isNotNull() & F.col("_l").isNull()).alias("feature_only"),
        F.count_if(F.col("_l").isNotNull() & F.col("_f").isNull()).alias("label_only"),
        *[F.count_if(m & (F.col("risk_class") == c)).alias(f"matched_class{c}")
          for c in range(3)])
    return agg.select("tenant", "matched", "feature_only", "label_only",
                      safe_div("matched", F.col("matched") + F.col("feature_only"))
                      .alias("feature_match_rate"),
                      safe_div("matched", F.col("matched") + F.col("label_only"))
                      .alias("label_match_rate"),
                      "matched_class0", "matched_class1", "matched_class2")
