"""Structured Streaming versions of the payment jobs.

Tables are read as file streams (each new Parquet file is new input) and run
with ``availableNow`` triggers against a checkpoint, so the same query can
run continuously or as restartable catch-up runs.  Results land in sinks that
are exactly-once across restarts:

* a file sink (append) for one-row-per-input outputs;
* a commit-logged ``foreachBatch`` sink (``buildrisk.operators.incremental
  .BatchLog``) for stateful results: a batch id is written once, a re-run batch
  is skipped, and readers see committed batches only.

Stateful work lives in Spark's state store: a grouped aggregation for the
late-entry audit, a stream-stream join of postings and pay details, and
session windows for the payments of an item, where late rows may merge clusters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.operators.incremental import BatchLog

GAP = dt.timedelta(days=3)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: folders as they are, a single file as a
    glob that matches just that file."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(stream_source_path(spark, path))


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (resumable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on local disk, instead of the executors' heap."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def committed_batches_sink(log: BatchLog):
    """foreachBatch writer: each batch id is written once and committed."""
    def write(df: DataFrame, batch_id: int) -> None:
        bid = f"{batch_id:012d}"
        if bid in log.committed():
            return
        attempt = log.new_attempt(bid)
        df.write.mode("errorifexists").parquet(attempt)
        log.commit(bid, attempt)
    return write


def latest_batch(log: BatchLog, schema: T.StructType) -> DataFrame:
    """Rows of the last committed batch (for complete-mode snapshots)."""
    commits = log.committed()
    if not commits:
        return log.spark.createDataFrame([], schema)
    return log.spark.read.schema(schema).parquet(commits[max(commits)])


def all_batches(log: BatchLog, schema: T.StructType) -> DataFrame:
    """Rows of every committed batch with the batch id."""
    commits = log.committed()
    if not commits:
        return log.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None)
                                                                .cast("string"))
    parts = [log.spark.read.schema(schema).parquet(p).withColumn("batch_id", F.lit(b))
             for b, p in sorted(commits.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- late postings ----------------------------------------------------------------------

AUDIT_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("entry_month", T.DateType()),
    T.StructField("postings", T.LongType()), T.StructField("late", T.LongType())])


def late_posting_counts(postings: DataFrame, late_days: int = 30) -> DataFrame:
    """Per tenant and UTC entry month: postings and those entered > ``late_days`` late."""
    entry = F.to_date(F.date_trunc("month", F.col("created_on")))
    late = F.col("posting_date").isNotNull() & (
        F.col("created_on").cast("timestamp_ntz")
        > F.col("posting_date") + F.expr(f"INTERVAL {late_days} DAYS"))
    return postings.groupBy("tenant", entry.alias("entry_month")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(late).alias("late"))


def audit_late_postings(spark: SparkSession, postings: DataFrame, root: str) -> DataFrame:
    """Stream the audit into a complete-mode snapshot sink and return the final counts."""
    log = BatchLog(spark, f"{root}/sink")
    run_to_end(late_posting_counts(postings).writeStream.outputMode("complete")
               .foreachBatch(committed_batches_sink(log)), f"{root}/checkpoint")
    out = latest_batch(log, AUDIT_SCHEMA)
    return out.select("tenant", "entry_month", "postings", "late",
                      (F.col("late") / F.col("postings")).alias("late_share"))


# ---- score requests ---------------------------------------------------------------------

def resolve_request_stream(spark: SparkSession, requests: DataFrame, projects: DataFrame,
                           resolve, root: str) -> DataFrame:
    """Resolve streamed requests against projects (a stream-static join) into an
    exactly-once file sink; returns the sink's rows."""
    out = f"{root}/output"
    run_to_end(resolve(requests, projects).writeStream.outputMode("append").format("parquet")
               .option("path", out), f"{root}/checkpoint")
    return spark.read.parquet(out)


# ---- daily burn from two streams --------------------------------------------------------

CONTRIBUTION = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("item_id", T.LongType()),
    T.StructField("posting_day", T.DateType()), T.StructField("amount", T.DecimalType(38, 4)),
    T.StructField("rows", T.LongType())])


def daily_totals(rows: DataFrame, count: Column) -> DataFrame:
    """Paid amount and detail rows (the sum of ``count``) per tenant, item and posting day."""
    return rows.groupBy("tenant", "item_id", "posting_day").agg(
        F.sum("amount").cast("decimal(38,4)").alias("amount"), F.sum(count).cast("long").alias("rows"))


def stream_daily_burn(spark: SparkSession, postings: DataFrame, details: DataFrame,
                      root: str) -> DataFrame:
    """Paid amount and detail rows per (tenant, item, posting day) from two streams.

    The join keeps the rows of both streams without a time limit, so a detail finds its posting
    however late either arrives.  Each batch writes the daily totals of its new matches through a
    commit-logged sink; the result sums them, so a restart neither loses nor double counts a batch.
    """
    posted = postings.where(F.col("posting_date").isNotNull()).select(
        "tenant", "w_posting_id", F.col("pay_item_id").alias("item_id"), F.to_date("posting_date").alias("posting_day"))
    paid = details.select("tenant", F.col("work_posting_id").alias("w_posting_id"),
                          F.col("work_item_id").alias("item_id"), "amount")
    log = BatchLog(spark, f"{root}/sink")
    write = committed_batches_sink(log)
    with state_on_disk(spark):
        run_to_end(posted.join(paid, ["tenant", "w_posting_id", "item_id"]).writeStream.outputMode("append")
                   .foreachBatch(lambda df, batch: write(daily_totals(df, F.lit(1)), batch)), f"{root}/checkpoint")
    return daily_totals(all_batches(log, CONTRIBUTION), F.col("rows"))


# ---- sessionised payments ---------------------------------------------------------------

CLUSTER_ROWS = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("item_id", T.LongType()),
    T.StructField("cluster_start", T.TimestampNTZType()),
    T.StructField("cluster_end", T.TimestampNTZType()),
    T.StructField("cluster_burn", T.DoubleType()), T.StructField("rows", T.LongType())])


def merge_clusters(clusters: list[list], points: list[tuple], gap: dt.timedelta = GAP
                   ) -> list[list]:
    """Add (time, burn) points to sorted [start, end, burn, rows] clusters; a point or
    cluster within ``gap`` (inclusive) of the next joins it, so late points can bridge."""
    items = [list(c) for c in clusters] + [[t, t, b, 1] for t, b in points]
    items.sort(key=lambda c: (c[0], c[1]))
    out: list[list] = []
    for c in items:
        if out and c[0] - out[-1][1] <= gap:
            last = out[-1]
            last[1] = max(last[1], c[1])
            last[2] += c[2]
            last[3] += c[3]
        else:
            out.append(c)
    return out


def stream_posting_clusters(spark: SparkSession, burn: DataFrame, root: str) -> DataFrame:
    """Sessionise streamed burn rows per item, by the rule of ``merge_clusters``.

    The state holds one row per cluster, never the raw rows, and has no time limit, so a late row
    can still join or bridge clusters.  Each batch writes all clusters; the last one is the result.
    """
    clusters = burn.groupBy("tenant", "item_id", F.session_window("posting_date", f"{GAP.days} days")).agg(
        F.min("posting_date").alias("cluster_start"), F.max("posting_date").alias("cluster_end"),
        F.sum("this_burn").alias("cluster_burn"), F.count(F.lit(1)).alias("rows")).drop("session_window")
    log = BatchLog(spark, f"{root}/sink")
    with state_on_disk(spark):
        run_to_end(clusters.writeStream.outputMode("complete")
                   .foreachBatch(committed_batches_sink(log)), f"{root}/checkpoint")
    w = Window.partitionBy("tenant", "item_id").orderBy("cluster_start")
    return latest_batch(log, CLUSTER_ROWS).select(
        "tenant", "item_id", F.row_number().over(w).cast("int").alias("cluster_seq"),
        "cluster_start", "cluster_end", "cluster_burn", "rows")
