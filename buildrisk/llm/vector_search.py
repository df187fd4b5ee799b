"""Nearest neighbours by inner product, through learned partitions.

A graph of nearest neighbours over a sample of the vectors is cut into equal parts with few
edges between them.  A small network learns which part a vector belongs to.  It places every
vector of the table in its likeliest part, and sends each query to the likeliest parts until
they hold a neighbour with the wanted probability, and enough candidates; there all vectors are
ranked exactly.

Defined results: vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part, like rows without id; ties go to the smaller id; a query has
fewer rows where there are fewer candidates; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.llm.saved import saved

_BLOCK = 50_000  # vectors of a part that one task ranks


def neighbour_graph(vectors: np.ndarray, count: int = 10) -> np.ndarray:
    """The nearest other rows of each row, by inner product."""
    found = []
    for start in range(0, len(vectors), 1000):
        scores = vectors[start:start + 1000] @ vectors.T
        rows = np.arange(len(scores))
        scores[rows, rows + start] = -np.inf
        found.append(np.argpartition(-scores, min(count, len(vectors) - 1) - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(near: np.ndarray, levels: int, rounds: int = 40) -> np.ndarray:
    """Halve the graph ``levels`` times along its slowest mode of diffusion."""
    part, random = np.zeros(len(near), np.int64), np.random.default_rng(0)
    for _ in range(levels):
        halves = np.zeros(len(near), np.int64)
        inside = part[near] == part[:, None]
        value = random.standard_normal(len(near))
        size = np.maximum(np.bincount(part), 1)
        for _ in range(rounds):
            spread = value + (value[near] * inside).sum(axis=1)
            np.add.at(spread, near, value[:, None] * inside)
            value = spread - (np.bincount(part, spread) / size)[part]
            value /= np.abs(value).max() + 1e-30
        for k in range(len(size)):
            own = np.flatnonzero(part == k)
            halves[own[np.argsort(value[own])[len(own) // 2:]]] = 1
        part = part * 2 + halves
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def _with_one(values: np.ndarray) -> np.ndarray:
        return np.hstack([values, np.ones((len(values), 1))])

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        hidden = np.maximum(self._with_one(unit) @ self.first, 0)
        out = self._with_one(hidden) @ self.second
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, near: np.ndarray, part: np.ndarray, hidden: int = 128,
                 epochs: int = 30) -> Router:
    """Learn for each vector the shares of the parts among its neighbours and itself."""
    random, parts = np.random.default_rng(1), int(part.max()) + 1
    goal = np.zeros((len(vectors), parts))
    for column in [part, *part[near].T]:
        goal[np.arange(len(vectors)), column] += 1 / (near.shape[1] + 1)
    router = Router(random.standard_normal((vectors.shape[1] + 1, hidden)) * 0.2,
                    random.standard_normal((hidden + 1, parts)) * 0.1)
    weights = [router.first, router.second]
    mean, square, step = [0.0, 0.0], [0.0, 0.0], 0
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(epochs):
        order = random.permutation(len(vectors))
        for start in range(0, len(order), 256):
            some, step = order[start:start + 256], step + 1
            inputs = router._with_one(unit[some])
            middle = router._with_one(np.maximum(inputs @ router.first, 0))
            error = (router.probabilities(vectors[some]) - goal[some]) / len(some)
            back = (error @ router.second.T)[:, :-1] * (middle[:, :-1] > 0)
            for k, grad in enumerate((inputs.T @ back, middle.T @ error)):
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad ** 2
                weights[k] -= 0.003 * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return router


def rank(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """The ``count`` best vectors for each query, itself left out, ties to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not vectors.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    ids = vectors["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    values = np.array(vectors["vector"].combine_chunks().flatten()).reshape(len(ids), -1)[order]
    wanted = queries["id"].to_numpy()
    asked = np.array(queries["vector"].combine_chunks().flatten()).reshape(len(wanted), -1)
    out = []
    for start in range(0, len(wanted), 200):
        scores = asked[start:start + 200] @ values.T
        for k, row in enumerate(scores, start):
            row[ids == wanted[k]] = -np.inf
            least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
            # Equal vectors must tie: sum those near the limit again, in the same order each.
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) \
                if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (values[near] * asked[k]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:count]
            out.append((np.full(len(best), wanted[k]), ids[near[best]], exact[best]))
    return pa.table([np.concatenate(x) for x in zip(*out)], names=names)


def nearest(table: DataFrame, is_query: Column, count: int = 20, sample_rows: int = 8_000,
            levels: int = 4, coverage: float = 0.95, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest rows found for each query.

    ``sample_rows`` bounds the vectors that the parts, 2 to the power of ``levels``, are learned
    from; all rows are indexed.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        is_query.alias("asks")).where("id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = {r["n"]: r["count"] for r in rows.groupBy(F.size("vector").alias("n")).count().collect()}
    width, total = max(sizes, key=sizes.get, default=0), max(sizes.values(), default=0)
    rows = rows.where(F.size("vector") == width)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / max(total, 1))
    sample = rows.where(chosen).select("vector").toPandas() if total else pd.DataFrame({"vector": []})
    router = None
    if len(sample) > 20 << levels:
        known = np.stack(sample["vector"])
        near = neighbour_graph(known)
        router = train_router(known, near, balanced_parts(near, levels))
    shared = table.sparkSession.sparkContext.broadcast(router)  # bounded by its layers

    @F.pandas_udf(T.IntegerType())
    def likeliest(vectors: pd.Series) -> pd.Series:
        if shared.value is None or not len(vectors):
            return pd.Series(0, vectors.index)
        return pd.Series(shared.value.probabilities(np.stack(vectors)).argmax(axis=1), vectors.index)

    placed = saved(rows.withColumn("part", likeliest("vector")), "vector_parts")
    found = placed.groupBy("part").agg(F.count("id").alias("n"), F.count_distinct("id").alias("ids")).collect()
    sizes = {r["part"]: r["n"] for r in found}
    held = np.zeros(1 << levels, np.int64)
    for r in found:
        held[r["part"]] = r["ids"]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def parts(vectors: pd.Series) -> pd.Series:
        """Parts in order of probability, until they reach the coverage and hold enough others."""
        if shared.value is None or not len(vectors):
            return pd.Series([[0]] * len(vectors), vectors.index)
        chance = shared.value.probabilities(np.stack(vectors))
        order = np.argsort(-chance, axis=1, kind="stable")
        so_far = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        enough = ((so_far < coverage) | (np.cumsum(held[order], axis=1) <= count)).sum(axis=1) + 1
        return pd.Series([o[:n] for o, n in zip(order, enough)], vectors.index)

    blocks = F.create_map(*[F.lit(int(x)) for k, n in sizes.items() for x in (k, n // _BLOCK + 1)]) \
        if sizes else F.create_map(F.lit(0), F.lit(1))
    index = placed.select("id", "vector", "part") \
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks[F.col("part")]))
    queries = placed.where("asks").select("id", "vector", F.explode(parts("vector")).alias("part")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(
            blocks[F.col("part")], F.lit(1)).cast("long") - 1)))
    found = queries.groupBy("part", "block").cogroup(index.groupBy("part", "block")).applyInArrow(
        lambda left, right: rank(left, right, count), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
