"""Text quality scored by an additive model with pairwise interactions.

Each feature of a text has a table with one number per bin, and some pairs of features have a
small table of their own.  A score is the sum of the numbers that a text's bins select.  The
tables are learned by boosting in turn: each feature, again and again, gets a shallow tree
fitted to what the others leave unexplained.

Defined results: null and empty texts have features of zero and are scored like others;
repeated rows get equal scores; without labels every score is the prior of 0.5; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.llm.word_arrays import Words, mix

_BYTES = {
    "upper": range(ord("A"), ord("Z") + 1),
    "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".,;:?",
    "loud": b"!",
    "bar": b"|",
    "sign": b"#$%&*@^~=<>{}[]\\/_+",
    "line": b"\n",
    "wide": range(128, 256),
}
FEATURES = ("log_words", "word_length", "distinct_words", "repeated_next", "repeated_triples",
            *(f"{k}_share" for k in _BYTES), "loud_words")
_BINS, _COARSE = 32, 8


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text."""
    words = Words(texts)
    count, size = np.diff(words.firsts), np.diff(words.offsets)
    some, chars = np.maximum(count, 1), np.maximum(size, 1)

    def per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    def distinct(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(hashes + rows.astype(np.uint64)), return_index=True)
        return per_text(rows[first])

    same = words.hashes[1:] == words.hashes[:-1]
    same &= words.text[1:] == words.text[:-1]
    at, triples = words.windows(3)
    owner = np.repeat(np.arange(len(texts)), size)
    shares = []
    for units in _BYTES.values():
        chosen = np.isin(np.arange(256), list(units))
        shares.append(per_text(owner[chosen[words.data]]) / chars)
    last = words.data[words.ends - 1] if len(words.ends) else words.data
    signs = ~np.isin(last, list(b".,;:?\"')")) & (last < 128) & \
        ~((last | 32 >= ord("a")) & (last | 32 <= ord("z"))) & ~((last >= 48) & (last < 58))
    return np.stack([
        np.log1p(count), np.bincount(words.text, words.ends - words.starts, len(texts)) / some,
        distinct(words.text, words.hashes) / some, per_text(words.text[1:][same]) / some,
        1 - distinct(words.text[at], triples) / np.maximum(per_text(words.text[at]), 1),
        *shares, per_text(words.text[signs]) / some], axis=1)


def features(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and an array of FEATURES for every row."""
    rows = docs.select(*keys, F.col(text).alias("__text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.array(pa.compute.binary_length(batch["__text"]).fill_null(0)))
            cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 2_000_000))
            cuts = [*np.unique(np.append(0, cuts)), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                values = text_features(part["__text"]) if part.num_rows else np.zeros((0, len(FEATURES)))
                yield pa.RecordBatch.from_arrays(
                    [*(part[k] for k in keys), pa.array(list(values), pa.list_(pa.float64()))],
                    names=[*keys, "features"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keys)
    return rows.mapInArrow(measure, f"{kinds}, features array<double>")


def _best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    left, under = np.cumsum(grad)[:-1], np.cumsum(weight)[:-1]
    gain = left ** 2 / (under + 1) + (grad.sum() - left) ** 2 / (weight.sum() - under + 1)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree of ``depth`` over bins in order."""
    base = grad.sum() ** 2 / (weight.sum() + 1)
    gain, cut = _best_cut(grad, weight)
    if depth == 0 or gain <= base + 1e-9:
        return np.full(len(grad), grad.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(grad[:cut], weight[:cut], depth - 1),
                           _tree(grad[cut:], weight[cut:], depth - 1)])


def _quarters(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts a square table once along each side."""
    best = -1.0, np.zeros_like(grad)
    for a in range(1, _COARSE):
        for b in range(1, _COARSE):
            parts = [(slice(None, a), slice(None, b)), (slice(None, a), slice(b, None)),
                     (slice(a, None), slice(None, b)), (slice(a, None), slice(b, None))]
            sums = [(grad[p].sum(), weight[p].sum() + 1) for p in parts]
            if (gain := sum(g * g / w for g, w in sums)) > best[0]:
                steps = np.zeros_like(grad)
                for p, (g, w) in zip(parts, sums):
                    steps[p] = g / w
                best = gain, steps
    return best


@dataclass
class AdditiveModel:
    """Bin edges and a table for each feature, and tables for pairs of them."""

    edges: list[np.ndarray]
    prior: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], "right")
                         for k, e in enumerate(self.edges)], axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        bins = self.bins(values)
        total = self.prior + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * _COARSE // _BINS
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, good: np.ndarray, counts: np.ndarray, rounds: int = 60, pairs: int = 5,
        rate: float = 0.2) -> AdditiveModel:
    """Learn the tables from rows of features, their mean labels and how often they occur."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, _BINS + 1)[1:-1])) for v in values.T]
    share = np.clip(np.average(good, weights=counts), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))),
                          np.zeros((values.shape[1], _BINS)))
    bins = model.bins(values)
    coarse = bins * _COARSE // _BINS
    total = np.full(len(good), model.prior)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return counts * (good - p), counts * p * (1 - p)

    for _ in range(rounds):
        for k in range(values.shape[1]):
            grad, weight = left()
            step = rate * _tree(np.bincount(bins[:, k], grad, _BINS),
                                np.bincount(bins[:, k], weight, _BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    grad, weight = left()
    cells = {(a, b): coarse[:, a] * _COARSE + coarse[:, b]
             for a, b in combinations(range(values.shape[1]), 2)}

    def square(cell: np.ndarray, what: np.ndarray) -> np.ndarray:
        return np.bincount(cell, what, _COARSE ** 2).reshape(_COARSE, _COARSE)

    gains = {k: (square(c, grad) ** 2 / (square(c, weight) + 1)).sum() for k, c in cells.items()}
    chosen = sorted(gains, key=gains.get)[-pairs:] if pairs else []
    for _ in range(rounds // 4):
        for k in chosen:
            grad, weight = left()
            step = rate * _quarters(square(cells[k], grad), square(cells[k], weight))[1]
            model.pairs[k] = model.pairs.get(k, 0) + step
            total += step.ravel()[cells[k]]
    return model


def train(labelled: DataFrame, sample_rows: int = 20_000) -> AdditiveModel | None:
    """Fit on up to ``sample_rows`` different rows of features, those with the smallest hashes.

    Each counts as often as it occurs, with the mean of its labels.
    """
    sample = labelled.where("label is not null").groupBy("features") \
        .agg(F.avg(F.col("label").cast("double")).alias("good"), F.count("label").alias("count")) \
        .orderBy(F.xxhash64("features"), "features").limit(sample_rows).toPandas()
    if not len(sample):
        return None
    return fit(np.stack(sample["features"]), sample["good"].to_numpy(), sample["count"].to_numpy())


def score_udf(docs: DataFrame, model: AdditiveModel | None):
    """A function of the features column that gives the probability of a good text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by features and bins

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        if shared.value is None or not len(values):
            return pd.Series(0.5, values.index)
        return pd.Series(shared.value.scores(np.stack(values)), values.index)

    return score
