"""Setup-time project features: what is known when a project starts.

Setup entities:

* projects: project rows with a name and at least one contract (a repeated
  project row counts once);
* setup items: distinct (tenant, item_id) contract items (module CONTMGT)
  whose contract exists and whose project is named.

Every feature is a grouped aggregate keyed by (tenant, project_id); nothing
here reads payments, so the features carry no label leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.functions.columns import calendar_days, safe_div

KEY = ["tenant", "project_id"]
BUDGET_MODULES = ("BDGTEST", "BDGTREV")


def named_projects(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("project_name").isNotNull()).dropDuplicates(KEY)


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.dropDuplicates(["tenant", "contract_id"])


def setup_items(projects: DataFrame, contracts: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct contract items of named projects, with contract and project ids."""
    it = (items.where(F.col("module_id") == "CONTMGT")
          .dropDuplicates(["tenant", "item_id"])
          .withColumnRenamed("parent_instance_id", "contract_id"))
    ct = distinct_contracts(contracts).select("tenant", "contract_id", "project_id")
    pj = named_projects(projects).select(*KEY)
    return it.join(ct, ["tenant", "contract_id"]).join(pj, KEY, "left_semi") \
        .withColumn("value", (F.col("unit_price") * F.col("contract_quantity")).cast("double"))


def schedule_features(projects: DataFrame, contracts: DataFrame) -> DataFrame:
    """Planned dates, duration and contract-duration spread per named project."""
    ct = distinct_contracts(contracts).join(named_projects(projects).select(*KEY), KEY,
                                            "left_semi")
    dur = calendar_days("closure_dt", "start_dt")
    valid = F.col("start_dt").isNotNull() & F.col("closure_dt").isNotNull() & (dur > 0)
    vd = F.when(valid, dur)
    agg = ct.groupBy(*KEY).agg(
        F.min("start_dt").alias("planned_start"), F.max("closure_dt").alias("planned_end"),
        F.count_if(valid).alias("valid_contracts"),
        F.count(F.lit(1)).alias("_all"),
        F.percentile(vd, 0.5).alias("median_contract_days"),
        F.max(vd).cast("int").alias("max_contract_days"),
        F.stddev_samp(vd).alias("stddev_contract_days"))
    pd_ = calendar_days("planned_end", "planned_start").cast("int")
    agg = agg.withColumn("planned_days", pd_).withColumn(
        "invalid_contracts", F.col("_all") - F.col("valid_contracts"))
    return agg.select(
        *KEY, "planned_start", "planned_end", "planned_days",
        F.when(F.col("planned_days").isNotNull(),
               F.log1p(F.greatest(F.col("planned_days"), F.lit(0)).cast("double")))
        .alias("log_planned_days"),
        F.month("planned_start").alias("start_month"),
        F.quarter("planned_start").alias("start_quarter"),
        F.month("planned_end").alias("end_month"), F.quarter("planned_end").alias("end_quarter"),
        "valid_contracts", "invalid_contracts",
        (F.col("invalid_contracts") / F.col("_all")).alias("invalid_share"),
        "median_contract_days", "max_contract_days", "stddev_contract_days")


def _alnum_prefix(c: str, n: int):
    cleaned = F.regexp_replace(F.col(c), "[^A-Za-z0-9]", "")
    return F.when(F.length(cleaned) > 0, F.substring(cleaned, 1, n))


def scope_features(setup: DataFrame, commitments: DataFrame) -> DataFrame:
    """Distinct counts of contracts, items, containers, commitments and item-number prefixes."""
    po = (commitments.where(F.col("po_type") == "CONTMGT")
          .select("tenant", F.col("po_type_instance_id").alias("contract_id"), "po_id")
          .distinct())
    contracts = setup.select(*KEY, "contract_id").distinct()
    com = (contracts.join(po, ["tenant", "contract_id"])
           .groupBy(*KEY).agg(F.count_distinct("po_id").alias("commitments")))
    agg = setup.groupBy(*KEY).agg(
        F.count_distinct("contract_id").alias("contracts"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("container_id").alias("containers"),
        F.count_distinct(_alnum_prefix("standard_item_no", 3)).alias("prefix3"),
        F.count_distinct(_alnum_prefix("standard_item_no", 5)).alias("prefix5"))
    j = agg.join(com, KEY, "left").fillna(0, subset=["commitments"])
    return j.select(*KEY, "contracts", "items", "containers", "commitments", "prefix3",
                    "prefix5", (F.col("items") / F.col("contracts")).alias("items_per_contract"),
                    safe_div("items", "containers").alias("items_per_container"),
                    F.log1p(F.col("items").cast("double")).alias("log_items"))


def planned_value_features(setup: DataFrame, schedule: DataFrame) -> DataFrame:
    """Signed/absolute planned value, rates per time, contract and item, spread, concentration."""
    v = F.col("value")
    agg = setup.groupBy(*KEY).agg(
        F.sum(v).alias("signed_value"), F.sum(F.abs(v)).alias("abs_value"),
        F.sum(v * v).alias("_sq"), F.max(F.abs(v)).alias("_maxabs"),
        F.count_distinct("contract_id").alias("_contracts"), F.count(F.lit(1)).alias("_items"),
        F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.percentile(v, 0.5).alias("median_value"), F.stddev_samp(v).alias("stddev_value"),
        F.avg((v < 0).cast("double")).alias("negative_share"),
        F.avg((v == 0).cast("double")).alias("zero_share"))
    j = agg.join(schedule.select(*KEY, "planned_days"), KEY, "left")
    pdays = F.when(F.col("planned_days") > 0, F.col("planned_days").cast("double"))
    absv = F.col("abs_value")
    return j.select(
        *KEY, "signed_value", "abs_value", F.log1p(absv).alias("log_abs_value"),
        (F.col("signed_value") / pdays).alias("value_per_day"),
        (F.col("signed_value") / (pdays / 30.0)).alias("value_per_month"),
        (F.col("signed_value") / F.col("_contracts")).alias("value_per_contract"),
        (F.col("signed_value") / F.col("_items")).alias("value_per_item"),
        "max_value", "mean_value", "median_value", "stddev_value", "negative_share",
        "zero_share",
        F.when(absv != 0, F.col("_sq") / (absv * absv)).alias("herfindahl"),
        F.when(absv != 0, F.col("_maxabs") / absv).alias("largest_share"))


def price_quantity_features(setup: DataFrame) -> DataFrame:
    """Max, median, 90th percentile and sample stddev of unit price and quantity."""
    p = F.col("unit_price").cast("double")
    q = F.col("contract_quantity").cast("double")
    agg = setup.groupBy(*KEY).agg(
        F.max(p).alias("price_max"), F.percentile(p, [0.5, 0.9]).alias("_p"),
        F.stddev_samp(p).alias("price_stddev"),
        F.max(q).alias("qty_max"), F.percentile(q, [0.5, 0.9]).alias("_q"),
        F.stddev_samp(q).alias("qty_stddev"))
    return agg.select(*KEY, "price_max", F.col("_p")[0].alias("price_median"),
                      F.col("_p")[1].alias("price_p90"), "price_stddev", "qty_max",
                      F.col("_q")[0].alias("qty_median"), F.col("_q")[1].alias("qty_p90"),
                      "qty_stddev")


def budget_link_features(setup: DataFrame, items: DataFrame) -> DataFrame:
    """How much of the planned items link to budget-estimate items."""
    budget = (items.where(F.col("module_id").isin(*BUDGET_MODULES))
              .dropDuplicates(["tenant", "item_id"])
              .select("tenant", F.col("item_id").alias("linked_budget_item"),
                      F.col("module_id").alias("_bmodule"),
                      (F.col("unit_price") * F.col("contract_quantity")).cast("double")
                      .alias("_bvalue")))
    linked = setup.join(budget, ["tenant", "linked_budget_item"], "left") \
        .withColumn("_linked", F.col("_bmodule").isNotNull())
    per_budget = (linked.where("_linked").select(*KEY, "linked_budget_item", "_bvalue")
                  .distinct().groupBy(*KEY).agg(F.sum("_bvalue").alias("linked_budget_value")))
    agg = linked.groupBy(*KEY).agg(
        F.max(F.col("_linked").cast("int")).alias("any_link"),
        F.count_distinct(F.when(F.col("_linked"), F.col("_bmodule"))).alias("budget_modules"),
        F.avg(F.col("_linked").cast("double")).alias("linked_item_share"),
        F.sum("value").alias("_signed"))
    j = agg.join(per_budget, KEY, "left")
    return j.select(*KEY, "linked_budget_value", "any_link", "budget_modules",
                    "linked_item_share",
                    safe_div("linked_budget_value", "_signed").alias("budget_to_planned"))


FEATURE_SOURCES = ("schedule", "scope", "planned_value", "price_quantity", "budget_link")


def setup_feature_tables(projects: DataFrame, contracts: DataFrame, items: DataFrame,
                         commitments: DataFrame) -> dict[str, DataFrame]:
    """All five dense setup-feature tables, keyed by (tenant, project_id)."""
    setup = setup_items(projects, contracts, items)
    sched = schedule_features(projects, contracts)
    return {
        "schedule": sched,
        "scope": scope_features(setup, commitments),
        "planned_value": planned_value_features(setup, sched),
        "price_quantity": price_quantity_features(setup),
        "budget_link": budget_link_features(setup, items),
    }


NON_FEATURES = {"tenant", "project_id", "planned_start", "planned_end"}


def numeric_feature_columns(df: DataFrame) -> list[str]:
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [n for n, t in df.dtypes if n not in NON_FEATURES
            and (t in numeric or t.startswith("decimal"))]


def dense_setup_features(tables: dict[str, DataFrame]) -> DataFrame:
    """The dense setup features joined on key (schedule features drive the rows).

    Keeps planned_start for time-based splits; every other column is a
    numeric feature cast to double.
    """
    base = tables["schedule"]
    out = base
    for name in FEATURE_SOURCES[1:]:
        out = out.join(tables[name], KEY, "left")
    feats = numeric_feature_columns(out)
    return out.select(*KEY, "planned_start", *[F.col(c).cast("double").alias(c) for c in feats])


def unlinked_as_zero(dense: DataFrame) -> DataFrame:
    """Dense features with a linked budget of 0, and its share of the planned value, where no item has a link."""
    none = F.col("any_link") == 0
    share = F.when(F.col("signed_value") != 0, F.lit(0.0))
    return dense.withColumns({
        "linked_budget_value": F.when(none, F.lit(0.0)).otherwise(F.col("linked_budget_value")),
        "budget_to_planned": F.when(none, share).otherwise(F.col("budget_to_planned"))})
