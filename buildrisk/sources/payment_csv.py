"""Typed reading of exported payment CSV files.

Exports come from different tools, so headers vary: a wanted column matches
a header exactly, else case-insensitively, else with underscores removed
(``WORK_POSTING_ID``, ``workpostingid`` and ``WorkPostingId`` all match
``work_posting_id``).  A leading byte-order mark is ignored and quoted fields
may span lines.  Values are cleaned in Spark expressions: numbers lose
thousands separators and blank, NULL, NaN, None or unparsable text becomes
null; timestamps are tried with fractional seconds, whole seconds, then as a
date only.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical payment export columns and their Spark types.
PAYMENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("tenant", "string"), ("work_posting_id", "bigint"), ("work_item_id", "bigint"),
    ("pe_id", "bigint"), ("quantity", "decimal(18,4)"), ("billing_rate", "decimal(18,4)"),
    ("amount", "decimal(18,4)"), ("po_id", "bigint"), ("status", "string"),
    ("posting_date", "timestamp_ntz"), ("created_on", "timestamp"))
MISSING_WORDS = ("", "NULL", "NAN", "NONE")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _compact(name: str) -> str:
    return name.replace("\ufeff", "").strip().upper().replace("_", "")


def match_header(wanted: str, header: Sequence[str]) -> str | None:
    """The header naming ``wanted``: exact, then upper-cased, then without underscores."""
    clean = {h: h.replace("\ufeff", "").strip() for h in header}
    for h, c in clean.items():
        if c == wanted:
            return h
    for h, c in clean.items():
        if c.upper() == wanted.upper():
            return h
    for h in header:
        if _compact(h) == _compact(wanted):
            return h
    return None


def clean_text(c: Column) -> Column:
    """Trimmed text, null when blank or a missing-value word."""
    t = F.trim(c)
    return F.when(t.isNull() | F.upper(t).isin(*MISSING_WORDS), F.lit(None)).otherwise(t)


def to_number(c: Column, spark_type: str) -> Column:
    return F.regexp_replace(clean_text(c), ",", "").try_cast(spark_type)


def to_timestamp(c: Column) -> Column:
    t = clean_text(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in TIMESTAMP_FORMATS])


def coerce(c: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return clean_text(c)
    if spark_type == "timestamp_ntz":
        return to_timestamp(c).cast("timestamp_ntz")
    if spark_type == "timestamp":
        return to_timestamp(c)
    return to_number(c, spark_type)


def files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[list[str]]:
    """The files under ``paths``, those with the same header line together.

    Files without a line are left out.
    """
    first = (spark.read.text(paths if isinstance(paths, str) else list(paths))
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("line"))
             .where((F.col("start") == 0) & (F.trim("value") != ""))
             .groupBy("file").agg(F.min_by("value", "line").alias("header")))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in row.files] for row in groups.orderBy("header").collect()]


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str],
                   columns: Sequence[tuple[str, str]] = PAYMENT_COLUMNS,
                   multiline: bool = True) -> DataFrame:
    """Read header CSV files as text, map headers to ``columns`` and coerce types.

    Files may differ in the order, spelling and number of their columns.  Wanted
    columns absent from a file come back as nulls.  Set ``multiline`` to false where
    no quoted field holds a line break, so that large files are read in parts.
    """
    out = spark.createDataFrame([], ", ".join(f"{name} {typ}" for name, typ in columns))
    for files in files_by_header(spark, paths):
        raw = (spark.read.option("header", True).option("multiLine", multiline)
               .option("escape", '"').option("encoding", "UTF-8").csv(files))
        found = []
        for name, typ in columns:
            h = match_header(name, raw.columns)
            src = F.col(f"`{h}`") if h is not None else F.lit(None).cast("string")
            found.append(coerce(src, typ).alias(name))
        out = out.unionByName(raw.select(*found))
    return out
