"""Jobs: object exports of project rows and their flattening back to columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildrisk.plans import common as C
from buildrisk.sources import objects as O


def project_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project_main row (repeats included) as one JSON object with a record number
    in (tenant, project_id, text) order."""
    return O.pack_rows(C.tables(spark, data_dir).project_main, ["tenant", "project_id"])


def json_export_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project object export flattened back to one text column per key."""
    export = C.materialize(project_json_export(spark, data_dir))
    return O.flatten_objects(export)
