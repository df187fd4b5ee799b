"""Object export round trips and flattening rules."""

import json

import pytest
from pyspark.sql import functions as F

from buildrisk.plans import exports as jobs
from buildrisk.sources import objects as O


def test_export_parses_back_to_rows(spark, sf001):
    out = jobs.project_json_export(spark, sf001).orderBy("record_id").collect()
    src = spark.read.parquet(f"{sf001}/project_main.parquet").collect()
    assert [r.record_id for r in out] == list(range(1, len(src) + 1))
    parsed = sorted((tuple(json.loads(r.all_columns_json).values()) for r in out), key=repr)
    assert parsed == sorted((tuple(r) for r in src), key=repr)
    keys = [(json.loads(r.all_columns_json)["tenant"], json.loads(r.all_columns_json)
             ["project_id"]) for r in out]
    assert keys == sorted(keys)


def test_flatten_rules(spark):
    # Made-up payloads covering booleans, numbers, nesting, nulls and missing keys.
    rows = [(1, '{"b": true, "a": "x", "n": 1.50, "o": {"k": [1, {}]}}'),
            (2, '{"a": "true", "z": null, "b": false}'),
            (3, '{"c": -0, "a": ""}')]
    df = spark.createDataFrame(rows, "record_id long, all_columns_json string")
    out = O.flatten_objects(df)
    assert out.columns == ["record_id", "b", "a", "n", "o", "z", "c"]
    got = {r.record_id: r for r in out.collect()}
    assert (got[1].b, got[1].a, got[1].n, got[1].o) == ("1", "x", "1.50", '{"k":[1,{}]}')
    assert (got[2].a, got[2].z, got[2].b, got[2].n) == ("true", "", "0", "")
    assert got[3].c == "-0"


def test_flatten_rejects_non_objects(spark):
    df = spark.createDataFrame([(1, "[1, 2]")], "record_id long, all_columns_json string")
    with pytest.raises(Exception):
        O.flatten_objects(df).collect()


def test_flatten_export_has_project_columns(spark, sf001):
    out = jobs.json_export_flatten(spark, sf001)
    assert out.columns == ["record_id", "tenant", "project_id", "project_name", "project_code",
                           "description", "status_id"]
    assert out.where(F.col("tenant") == "").count() == 0
