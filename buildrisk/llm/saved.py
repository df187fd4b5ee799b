"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buildrisk.sources.workspace import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under spark.checkpoint.dir, which all executors share, and
    read from there.  Where no such folder is set, this raises.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
