"""Payment facts: valid paid-work rows built from the seven ERP tables.

A payment fact is one match of the chain

    item (module CONTMGT) -> contract -> named project
         -> commitment (po_type CONTMGT, instance = contract)
         -> work posting (ITMPOST, same item and commitment)
         -> pay detail (same posting and item) -> pay estimate

always inside one tenant.  Repeated source rows and second commitments
multiply matches exactly as an inner join does; the amount is the item's
unit price times the paid quantity, kept as an exact decimal.

Join plan: the setup side (items, contracts, projects, commitments) is
reduced to (tenant, item_id, po_id) first and joined to postings, then to
pay details on (posting, item, tenant).  The posting id spreads a hot item
over many join keys, so the largest table never shuffles on a skewed key.
Ids come before the tenant in every key: sorts compare the first column by
its prefix, and with a few tenants there nearly all comparisons would tie.
Setup rows and pay estimates are far fewer than payments, so each task looks
them up in a hash table instead of sorting the payments once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTRACT_MODULE = "CONTMGT"
ITEM_POSTING_TYPE = "ITMPOST"

FACT_COLUMNS = ("tenant", "project_id", "contract_id", "item_id", "w_posting_id", "pe_id",
                "contract_start", "contract_closure", "posting_date", "amount")


def contract_setup(projects: DataFrame, contracts: DataFrame, items: DataFrame,
                   commitments: DataFrame) -> DataFrame:
    """Contract pay items of named projects with their contract commitments.

    One row per (item row, contract row, project row, commitment row) match:
    tenant, item_id, unit_price, contract_id, project_id, contract_start,
    contract_closure, po_id.
    """
    it = (items.where(F.col("module_id") == CONTRACT_MODULE)
          .select("tenant", "item_id", F.col("parent_instance_id").alias("contract_id"),
                  "unit_price"))
    ct = contracts.select("tenant", "contract_id", "project_id",
                          F.col("start_dt").alias("contract_start"),
                          F.col("closure_dt").alias("contract_closure"))
    pj = projects.where(F.col("project_name").isNotNull()).select("tenant", "project_id")
    po = (commitments.where(F.col("po_type") == CONTRACT_MODULE)
          .select("tenant", "po_id", F.col("po_type_instance_id").alias("contract_id")))
    return (it.join(ct, ["contract_id", "tenant"])
            .join(pj, ["project_id", "tenant"])
            .join(po, ["contract_id", "tenant"]))


def payment_facts(projects: DataFrame, contracts: DataFrame, items: DataFrame,
                  commitments: DataFrame, postings: DataFrame, details: DataFrame,
                  estimates: DataFrame) -> DataFrame:
    """Valid paid-work rows (see module docstring); columns ``FACT_COLUMNS``."""
    setup = contract_setup(projects, contracts, items, commitments)
    wp = (postings.where((F.col("reference_posting_type") == ITEM_POSTING_TYPE)
                         & F.col("status").isNotNull() & F.col("posting_date").isNotNull())
          .select("tenant", "w_posting_id", F.col("pay_item_id").alias("item_id"), "po_id",
                  "posting_date"))
    pd_ = details.select("tenant", F.col("work_posting_id").alias("w_posting_id"),
                         F.col("work_item_id").alias("item_id"), "pe_id", "quantity")
    pe = estimates.where(F.col("status").isNotNull()).select("tenant", "pe_id")
    posted = wp.join(setup.hint("shuffle_hash"), ["item_id", "po_id", "tenant"])
    facts = (pd_.join(posted, ["w_posting_id", "item_id", "tenant"])
             .join(pe.hint("shuffle_hash"), ["pe_id", "tenant"]))
    return facts.select(
        "tenant", "project_id", "contract_id", "item_id", "w_posting_id", "pe_id",
        "contract_start", "contract_closure", "posting_date",
        (F.col("unit_price") * F.col("quantity")).alias("amount"))


QUARANTINE_REASONS = (
    "orphan_posting", "item_mismatch", "posting_not_item_type", "posting_status_null",
    "posting_date_null", "estimate_missing", "estimate_status_null", "item_not_contract",
    "project_unnamed")


def payment_quarantine(projects: DataFrame, contracts: DataFrame, items: DataFrame,
                       postings: DataFrame, details: DataFrame,
                       estimates: DataFrame) -> DataFrame:
    """Classify every pay-detail row (repeats included) by its first failing check.

    Returns tenant, work_posting_id, work_item_id, pe_id, reason (NULL = valid).
    Each lookup is reduced to one row per key before the left join, so the
    detail rows are neither multiplied nor dropped.
    """
    key = ["tenant", "work_posting_id"]
    post = (postings.groupBy(F.col("tenant"), F.col("w_posting_id").alias("work_posting_id"))
            .agg(F.lit(True).alias("_posting")))
    # Postings of the detail's own item; the first failing flag is judged on
    # the best-qualified matching posting (a valid one wins over invalid ones).
    post_item = (postings.select(
        "tenant", F.col("w_posting_id").alias("work_posting_id"),
        F.col("pay_item_id").alias("work_item_id"),
        (F.col("reference_posting_type") == ITEM_POSTING_TYPE).alias("_is_item"),
        F.col("status").isNotNull().alias("_status"),
        F.col("posting_date").isNotNull().alias("_date"))
        .groupBy("tenant", "work_posting_id", "work_item_id")
        .agg(F.max(F.struct("_is_item", "_status", "_date")).alias("_p")))
    est = (estimates.groupBy("tenant", "pe_id")
           .agg(F.max(F.col("status").isNotNull()).alias("_est_status")))
    it = (items.groupBy("tenant", F.col("item_id").alias("work_item_id"))
          .agg(F.max(F.when(F.col("module_id") == CONTRACT_MODULE, F.col("parent_instance_id")))
               .alias("_contract_id"),
               F.max(F.col("module_id") == CONTRACT_MODULE).alias("_is_contract_item")))
    named_contracts = (contracts.join(projects.where(F.col("project_name").isNotNull())
                                      .select("tenant", "project_id").distinct(),
                                      ["tenant", "project_id"])
                       .groupBy("tenant", F.col("contract_id").alias("_contract_id"))
                       .agg(F.lit(True).alias("_named")))
    d = (details.select("tenant", "work_posting_id", "work_item_id", "pe_id")
         .join(post, key, "left")
         .join(post_item, key + ["work_item_id"], "left")
         .join(est, ["tenant", "pe_id"], "left")
         .join(it, ["tenant", "work_item_id"], "left")
         .join(named_contracts, ["tenant", "_contract_id"], "left"))
    reason = (F.when(F.col("_posting").isNull(), "orphan_posting")
              .when(F.col("_p").isNull(), "item_mismatch")
              .when(~F.col("_p._is_item"), "posting_not_item_type")
              .when(~F.col("_p._status"), "posting_status_null")
              .when(~F.col("_p._date"), "posting_date_null")
              .when(F.col("_est_status").isNull(), "estimate_missing")
              .when(~F.col("_est_status"), "estimate_status_null")
              .when(F.coalesce(F.col("_is_contract_item"), F.lit(False)) == F.lit(False),
                    "item_not_contract")
              .when(F.col("_named").isNull(), "project_unnamed"))
    return d.select("tenant", "work_posting_id", "work_item_id", "pe_id",
                    reason.alias("reason"))
