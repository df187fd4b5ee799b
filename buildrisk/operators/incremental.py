"""Restartable batch upserts: a kept pay-detail table and a kept delay-label table.

Each batch is applied exactly once through a commit log.  A batch writes its
output to a fresh attempt folder and then appends one commit record naming
that folder; readers see only committed attempts.  A stop before the commit
leaves an unreferenced attempt behind, and re-running the batch starts a new
one; re-running a committed batch changes nothing.  Nothing is overwritten or
deleted.

The row merge inserts the distinct batch rows that are not already present,
comparing all columns with null-safe equality.  The label refresh keeps the
raw payment rows of all committed batches, finds the projects a batch can
touch (through the items of its new postings and pay details), recomputes only
those projects' labels from the kept rows plus the setup tables, and publishes a
new label version where the touched keys are replaced and the others kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.sources.workspace import saved

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType())])


class BatchLog:
    """Commit log of batches applied to one kept table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def commits(self) -> DataFrame:
        path = f"{self.root}/commits"
        if not self._exists(path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def committed(self) -> dict[str, str]:
        """batch id -> committed attempt (one row per batch: a log-sized result)."""
        return {r.batch_id: r.attempt for r in self.commits().collect()}

    def new_attempt(self, batch_id: str) -> str:
        return f"{self.root}/data/batch={batch_id}/attempt={uuid.uuid4().hex}"

    def commit(self, batch_id: str, attempt: str) -> None:
        row = self.spark.createDataFrame(
            [(batch_id, attempt)], "batch_id string, attempt string") \
            .withColumn("committed_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def read(self, schema: T.StructType) -> DataFrame:
        """Union of all committed attempts (empty with ``schema`` before any commit)."""
        paths = sorted(self.committed().values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch(self, batch_id: str, schema: T.StructType) -> DataFrame:
        """Rows of one committed batch."""
        return self.spark.read.schema(schema).parquet(self.committed()[batch_id])


def null_safe_anti_join(new: DataFrame, kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``new`` with no row of ``kept`` equal on every column (nulls equal)."""
    cond = None
    for c in columns:
        e = new[c].eqNullSafe(kept[c])
        cond = e if cond is None else cond & e
    return new.join(kept, cond, "left_anti")


def merge_rows(log: BatchLog, batch_id: str, batch: DataFrame) -> str:
    """Insert the batch's distinct rows not already kept; a committed batch is skipped.

    Returns 'skipped' or 'committed'.
    """
    if batch_id in log.committed():
        return "skipped"
    cols = batch.columns
    kept = log.read(batch.schema)
    fresh = null_safe_anti_join(batch.dropDuplicates(cols), kept, cols)
    attempt = log.new_attempt(batch_id)
    fresh.write.mode("errorifexists").parquet(attempt)
    log.commit(batch_id, attempt)
    return "committed"


class LabelRefresher:
    """Delay labels kept current as pay details and postings arrive in batches.

    ``item_projects`` has the project of every item; each batch reads it, so it should be
    saved.  ``facts_fn(projects, postings, details)`` builds the payment facts of the given
    projects and ``labels_fn(facts)`` labels per project.
    """

    KEY = ["tenant", "project_id"]

    def __init__(self, spark: SparkSession, root: str, details_schema: T.StructType,
                 postings_schema: T.StructType, item_projects: DataFrame,
                 facts_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
                 labels_fn: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.details = BatchLog(spark, f"{root}/pay_details")
        self.postings = BatchLog(spark, f"{root}/work_postings")
        self.labels_log = BatchLog(spark, f"{root}/labels")
        self.details_schema = details_schema
        self.postings_schema = postings_schema
        self.item_projects = item_projects
        self.facts_fn = facts_fn
        self.labels_fn = labels_fn
        self.label_schema: T.StructType | None = None

    def _touched(self, new_details: DataFrame, new_postings: DataFrame) -> DataFrame:
        """(tenant, project_id) of projects whose payment rows a batch can change: those of the
        items of its new rows, as a pay detail counts only with a posting of its own item."""
        items = new_details.select("tenant", F.col("work_item_id").alias("item_id")).unionByName(
            new_postings.select("tenant", F.col("pay_item_id").alias("item_id"))).distinct()
        return items.join(self.item_projects, ["tenant", "item_id"]) \
            .select(*self.KEY).distinct()

    def current_labels(self) -> DataFrame | None:
        done = self.labels_log.committed()
        if not done:
            return None
        last = self.labels_log.commits().orderBy(F.col("committed_at").desc(),
                                                 F.col("batch_id").desc()).first()
        return self.spark.read.parquet(last.attempt)

    def apply(self, batch_id: str, details: DataFrame, postings: DataFrame) -> str:
        """Apply one batch of pay details and postings; 'skipped' when already applied."""
        if batch_id in self.labels_log.committed():
            return "skipped"
        for log, df in ((self.details, details), (self.postings, postings)):
            if batch_id not in log.committed():
                attempt = log.new_attempt(batch_id)
                df.write.mode("errorifexists").parquet(attempt)
                log.commit(batch_id, attempt)
        touched = saved(self._touched(self.details.read_batch(batch_id, self.details_schema),
                                      self.postings.read_batch(batch_id, self.postings_schema)))
        fresh = self.labels_fn(self.facts_fn(touched, self.postings.read(self.postings_schema),
                                             self.details.read(self.details_schema)))
        old = self.current_labels()
        merged = fresh if old is None else \
            old.join(touched, self.KEY, "left_anti").unionByName(fresh)
        attempt = self.labels_log.new_attempt(batch_id)
        merged.write.mode("errorifexists").parquet(attempt)
        self.labels_log.commit(batch_id, attempt)
        return "committed"
