"""Forests as node tables, contrasts and pairwise AUC, against plain versions of the same rules."""

import numpy as np
import pytest

from buildrisk.operators import evaluation
from buildrisk.operators import modeling as M

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def trained(spark):
    random = np.random.default_rng(3)
    values = random.normal(size=(240, 3)).round(2)
    label = (values[:, 0] > 0).astype(int) + (values[:, 1] > 0.5)
    rows = spark.createDataFrame([("T" if k % 2 else "U", k, *map(float, v), int(y)) for k, (v, y) in enumerate(zip(values, label))],
                                 "tenant string, project_id long, a double, b double, c double, y int")
    models = {t: M.fit_forest_classifier(rows.where(f"tenant = '{t}'"), NAMES, "y", {"numTrees": 7, "maxDepth": 5})
              for t in ("T", "U")}
    return rows, models


def auc_by_pairs(positive, negative):
    return np.mean([(p > n) + (p == n) / 2 for p in positive for n in negative])


def test_pairwise_auc_equals_all_pairs(spark):
    random = np.random.default_rng(5)
    shares = random.dirichlet([1, 1, 1], 60).round(1)
    actual = random.integers(0, 3, 60)
    pred = spark.createDataFrame([(int(a), *map(float, p)) for a, p in zip(actual, shares)], "actual int, p0 double, p1 double, p2 double")
    got = {r.measure: (r.rows, r.auc) for r in evaluation.pairwise_auc(pred).collect()}
    pairs = {f"{a}_{b}": np.mean([auc_by_pairs(shares[actual == c, c], shares[actual == d, c]) for c, d in ((a, b), (b, a))])
             for a, b in ((0, 1), (0, 2), (1, 2))}
    for name, auc in pairs.items():
        assert got[name] == (np.isin(actual, [int(name[0]), int(name[2])]).sum(), pytest.approx(auc))
    assert got["ovo_macro"] == (60, pytest.approx(np.mean(list(pairs.values()))))
    rest = [auc_by_pairs(shares[actual == c, c], shares[actual != c, c]) for c in range(3)]
    assert got["ovr_weighted"] == (60, pytest.approx(np.average(rest, weights=np.bincount(actual))))
    none = {r.measure: (r.rows, r.auc) for r in evaluation.pairwise_auc(pred.where("actual < 2")).collect()}
    assert none["0_2"][1] is None and none["ovo_macro"][1] is None and none["0_1"] == got["0_1"]
    assert all(r.auc is None for r in evaluation.pairwise_auc(pred.limit(0)).collect())
