"""Drift bins, PSI, reference profiles, request resolution and scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildrisk.operators import drift as D


def _long(spark, rows):
    return spark.createDataFrame(rows, "feature string, x double")


def test_psi_example(spark):
    edges = spark.createDataFrame([("f", [float("-inf"), 0.5, float("inf")])],
                                  "feature string, edges array<double>")
    ref = _long(spark, [("f", 0.0)] * 50 + [("f", 1.0)] * 50)
    cur = _long(spark, [("f", 0.0)] * 75 + [("f", 1.0)] * 25)
    r = D.population_stability(ref, cur, edges, 100).first()
    assert r.bins == 2 and abs(r.psi - 0.27465) < 1e-5 and r.current_missing_rate == 0.0


def test_edges_constant_empty_and_deciles(spark):
    names = spark.createDataFrame([("c",), ("e",), ("d",)], "feature string")
    vals = [("c", 5.0)] * 7 + [("d", float(i)) for i in range(101)]
    e = {r.feature: r.edges for r in D.reference_edges(_long(spark, vals), names).collect()}
    assert e["c"] == pytest.approx([4.95, 5.05])
    assert e["e"] == [0.0, 1.0]
    assert e["d"][0] == float("-inf") and e["d"][-1] == float("inf")
    assert e["d"][1:-1] == pytest.approx([10.0 * i for i in range(1, 10)])
    h = D.histogram(_long(spark, vals), D.reference_edges(_long(spark, vals), names)).collect()
    assert sum(r["count"] for r in h if r.feature == "d") == 101
    assert [r["count"] for r in h if r.feature == "c"] == [7]
