"""Association statistics against brute-force pandas/numpy versions on small inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from buildrisk.functions import stats as S


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "tenant string, project_id long, feature string, "
                                       "x double, y double")


def _brute_tau_b(x, y):
    n = len(x)
    num = n1 = n2 = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            num += dx * dy
            n1 += dx == 0
            n2 += dy == 0
    n0 = n * (n - 1) / 2
    return num / math.sqrt((n0 - n1) * (n0 - n2))


def test_linear_quantiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    vals = [(g, float(v)) for g in ("a", "b") for v in rng.integers(0, 9, 41 if g == "a" else 6)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: r for r in S.linear_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9],
                                              ["q1", "q2", "q3"]).collect()}
    for g in ("a", "b"):
        arr = np.array([v for k, v in vals if k == g])
        for name, p in (("q1", .25), ("q2", .5), ("q3", .9)):
            assert abs(got[g][name] - np.quantile(arr, p)) < 1e-12


def test_group_quantiles_of_odd_values_match_sorted_ones(spark):
    values = {"wide": [-1e300, -3.0, -0.0, 0.0, 1e-320, 2.0, 2.0001, 30.0, 30.0, float("inf")], "one": [5.0],
              "many": list(np.random.default_rng(2).normal(size=3000))}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("one", None)], "g string, v double")
    probs, names = [0.1, 0.5, 0.8], ["a", "b", "c"]
    for how, place in {"lower": lambda n, p: int((n - 1) * p), "next": lambda n, p: int(n * p)}.items():
        for r in S.group_quantiles(df, ["g"], "v", probs, names, how=how).collect():
            assert list(r)[1:] == [len(values[r.g]), *(sorted(values[r.g])[place(r.n, p)] for p in probs)]
    many = S.group_quantiles(df, ["g"], "v", probs, names).where("g = 'many'").first()
    assert list(many)[2:] == pytest.approx(list(np.quantile(values["many"], probs)))


def test_complement_median_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 50
    y = rng.integers(0, 12, n).astype(float)
    universe = spark.createDataFrame([(i, float(y[i])) for i in range(n)], "id long, y double")
    members = []
    for g, size in (("w1", 10), ("w2", 49), ("w3", 1), ("w4", 25)):
        for i in rng.choice(n, size, replace=False):
            members.append((g, int(i), float(y[i])))
    groups = spark.createDataFrame([(g,) for g in ("w1", "w2", "w3", "w4", "empty")], "g string")
    mem = spark.createDataFrame(members, "g string, id long, y double")
    got = {r.g: r.m for r in S.complement_linear_quantile(
        universe, mem.select("g", "y"), groups, "g", "y", 0.5, "m").collect()}
    for g in ("w1", "w2", "w3", "w4", "empty"):
        ids = {i for k, i, _ in members if k == g}
        rest = np.array([y[i] for i in range(n) if i not in ids])
        assert abs(got[g] - np.median(rest)) < 1e-12, g
