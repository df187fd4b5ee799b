"""Shared building blocks of the jobs: typed tables -> facts -> labels -> features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.operators import labels as L
from buildrisk.operators.incremental import LabelRefresher
from buildrisk.operators import payments as P
from buildrisk.sources.tables import SCHEMAS, Tables
from buildrisk.sources.workspace import saved


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def facts(t: Tables) -> DataFrame:
    return P.payment_facts(t.project_main, t.contract_master, t.item_details, t.commitments,
                           t.work_postings, t.pay_details, t.pay_estimates)


def delay_labels(t: Tables) -> DataFrame:
    return L.schedule_delay_labels(facts(t))


def overrun_labels(t: Tables, labels: DataFrame | None = None) -> DataFrame:
    labels = delay_labels(t) if labels is None else labels
    return L.budget_overrun_labels(labels, L.planned_item_value(t.item_details,
                                                                t.contract_master))


def write_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    The write never overwrites (mode ``errorifexists``); reading back uses
    the written schema so partition columns keep their types.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` under the session's checkpoint folder and return the saved table.

    Used for tables that a job reads many times (ranks, quantiles and range
    partitioning each re-read their input): saving them once cuts the lineage
    back to the raw payment tables and survives lost executors.
    """
    return saved(df)


def item_projects(t: Tables) -> DataFrame:
    """(tenant, item_id, project_id) of contract items of named projects."""
    items = t.item_details.where(F.col("module_id") == P.CONTRACT_MODULE).select(
        "tenant", "item_id", F.col("parent_instance_id").alias("contract_id")).distinct()
    contracts = t.contract_master.select("tenant", "contract_id", "project_id").distinct()
    named = t.project_main.where(F.col("project_name").isNotNull()) \
        .select("tenant", "project_id").distinct()
    return items.join(contracts, ["tenant", "contract_id"]).join(
        named, ["tenant", "project_id"]).select("tenant", "item_id", "project_id").distinct()


def label_refresher(spark: SparkSession, t: Tables, root: str):
    """A restartable delay-label store under ``root`` fed by pay-detail and posting batches."""
    def facts_fn(projects: DataFrame, postings: DataFrame, details: DataFrame) -> DataFrame:
        # Joins limit the payments to those of the projects, so only the project table is filtered.
        return P.payment_facts(t.project_main.join(projects, ["tenant", "project_id"], "left_semi"),
                               t.contract_master, t.item_details, t.commitments, postings, details,
                               t.pay_estimates)

    return LabelRefresher(spark, root, SCHEMAS["pay_details"], SCHEMAS["work_postings"],
                          materialize(item_projects(t)), facts_fn, L.schedule_delay_labels)


INCREMENTAL_LABEL_COLUMNS = ("tenant", "project_id", "percent_delayed", "risk_class",
                             "exclusion_reason", "posted_amount", "detail_rows")
