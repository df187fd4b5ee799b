"""Groups of nearly equal documents, by weighted MinHash.

A text is a set of shingles of five words, each weighted by how often it occurs.  Every shingle
sends a Poisson process of arrivals, the faster the heavier it is, to random registers of the
signature; a register keeps the shingle that came first.  A shingle stops as soon as its next
arrival would be later than all registers.  Two signatures agree in a register with the texts'
probability Jaccard similarity.

Texts that agree in a band of registers are in one bucket.  In each bucket all texts are first
compared with one of them, so thousands of copies cost one comparison each.  Where that leaves
several groups in a bucket, each text is compared with the one of another group that its signature
agrees with most, which joins nearly all texts that belong together.  Then all pairs of texts that
still have different groups are tried: first by the number of registers in which longer signatures
agree, then, where that is high enough for similar texts, exactly.

Defined results: a text without words is in no group but its own, like a document without id;
texts of fewer than five words are one shingle; equal texts are one group; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.llm.components import components
from buildrisk.llm.saved import saved
from buildrisk.llm.word_arrays import Words, mix

SHINGLE = 5
BANDS, ROWS = 42, 6  # of texts with similarity 0.8, three pairs in a million share no band
FINE = 4 * BANDS * ROWS  # registers that decide which pairs of large groups are compared exactly
_BLOCK = 1_000  # texts of a bucket that are tried with as many others in one go
_TASK_ROWS = 2_000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of each distinct shingle, in order."""
    words = Words(texts)
    at, hashes = words.windows(SHINGLE)
    owner = words.text[at]
    counts = np.diff(words.firsts)
    for size in range(1, SHINGLE):
        if (counts == size).any():
            at, short = words.windows(size)
            own = counts[words.text[at]] == size
            owner, hashes = np.append(owner, words.text[at][own]), np.append(hashes, short[own])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(np.append(first, len(order)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """The shingle that arrives first at each register of each text."""
    came = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        drawn = mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % 2 ** 64))
        time = time - np.log(((drawn >> np.uint64(11)) + 0.5) / 2 ** 53) / weights
        slot = owner * registers + (mix(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(came, slot, time)
        first = came[slot] == time
        winner[slot[first]] = hashes[first]
        last = came.reshape(texts, registers).max(axis=1)
        on = time < last[owner]
        owner, hashes, weights, time = owner[on], hashes[on], weights[on], time[on]
    return winner.reshape(texts, registers)


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, node, text) to (id, node, bands, sketch), the last two null without words.

    ``bands`` has a key for each band, and ``sketch`` a byte of each register.
    """
    for batch in batches:
        sizes = np.cumsum(np.array(pa.compute.binary_length(batch["text"]).fill_null(0)))
        cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 2_000_000))
        cuts = [*np.unique(np.append(0, cuts)), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            owner, hashes, counts = shingles(part["text"])
            found = signatures(owner, hashes, counts, part.num_rows).reshape(-1, BANDS, ROWS)
            keys = np.zeros(found.shape[:2], np.uint64)
            for k in range(ROWS):
                keys = mix(keys + found[:, :, k])
            has = np.isin(np.arange(part.num_rows), owner)
            rows = [k if h else None for k, h in zip(keys.view(np.int64), has)]
            short = [x.tobytes() if h else None for x, h in zip(found.astype(np.uint8), has)]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["node"], pa.array(rows, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                names=["id", "node", "bands", "sketch"])


def fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, sketch) with a byte of each of ``FINE`` registers."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = signatures(*shingles(part["text"]), part.num_rows, FINE).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([part["node"], pa.array([x.tobytes() for x in found], pa.binary())],
                                             names=["node", "sketch"])


def least_agreement(threshold: float, registers: int = BANDS * ROWS) -> int:
    """Number of registers in which fewer than one in a million pairs so similar fail to agree."""
    count, below = 0, (1 - threshold) ** registers
    while below < 1e-6:
        count += 1
        below += comb(registers, count) * threshold ** count * (1 - threshold) ** (registers - count)
    return count


def _unpacked(sketches: pa.Array | pd.Series) -> np.ndarray:
    """A row of bytes for each sketch, filled up to whole 64-bit words."""
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))


def _agreement(one: np.ndarray, two: np.ndarray, registers: int) -> np.ndarray:
    """In how many of the registers, at most 2,040, each row of ``one`` agrees with ``two``."""
    sums = (one == two).view(np.uint64).sum(axis=1)  # eight sums side by side
    return sums.view(np.uint8).reshape(-1, 8).sum(axis=1, dtype=np.int64) - -registers % 8


@F.pandas_udf(T.LongType())
def agreement(one: pd.Series, two: pd.Series) -> pd.Series:
    """In how many registers the sketches of each row agree."""
    return pd.Series(_agreement(_unpacked(one), _unpacked(two), BANDS * ROWS) if len(one) else [], dtype="int64")


def alike(table: pa.Table, registers: int, least: int, nearest: bool) -> pa.Table:
    """Pairs of texts of one place, but of different roots, that agree in ``least`` registers.

    A place holds one block of a bucket, or two that are tried with each other.  With ``nearest``,
    each text is paired only with the one that it agrees with most.
    """
    table = table.sort_by([("place", "ascending"), ("block", "ascending"), ("node", "ascending")])
    place, block, node, root = (table[c].to_numpy() for c in ("place", "block", "node", "root"))
    sketches = _unpacked(table["sketch"].to_pylist())
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    found = [np.zeros((3, 0), np.int64)]
    most, other = np.full(len(node), least - 1), np.zeros(len(node), np.int64)
    for start, end in zip(starts, np.append(starts[1:], len(place))):
        second = start + np.searchsorted(block[start:end], block[start], "right")
        for row in range(start, second):
            low = second if second < end else row + 1
            others = low + np.flatnonzero(root[low:end] != root[row])
            agreed = _agreement(sketches[others], sketches[row], registers)
            if not nearest:
                others, agreed = others[agreed >= least], agreed[agreed >= least]
                found.append(np.stack([np.full(len(others), row), others, agreed]))
            elif len(others):
                better = agreed > most[others]
                most[others[better]], other[others[better]] = agreed[better], row
                best = agreed.argmax()
                if agreed[best] > most[row]:
                    most[row], other[row] = agreed[best], others[best]
    if nearest:
        rows = np.flatnonzero(most >= least)
        found.append(np.stack([rows, other[rows], most[rows]]))
    a, b, agreed = np.concatenate(found, axis=1)
    return pa.table({"a": node[a], "b": node[b], "root_a": root[a], "root_b": root[b], "agreed": agreed})


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts from the weights of all their shingles (0: not in the text)."""
    with np.errstate(divide="ignore"):
        ratio = a / b
    order = np.argsort(-ratio)
    a, b, ratio = a[order], b[order], ratio[order]
    last = np.searchsorted(-ratio, -ratio, "right")
    above = np.append(0, np.cumsum(a))[last]
    below = b.sum() - np.append(0, np.cumsum(b))[last]
    both = (a > 0) & (b > 0)
    return float((1 / (above[both] / a[both] + below[both] / b[both])).sum())


@F.pandas_udf(T.DoubleType())
def similarity(one: pd.Series, two: pd.Series) -> pd.Series:
    """Probability Jaccard similarity of the texts of each row."""
    out = []
    for start in range(0, len(one), 256):
        sides = [shingles(pa.array(s[start:start + 256], pa.large_string())) for s in (one, two)]
        count = len(one[start:start + 256])
        cuts = [np.searchsorted(owner, np.arange(count + 1)) for owner, _, _ in sides]
        for k in range(count):
            (x, n), (y, m) = ((h[c[k]:c[k + 1]], w[c[k]:c[k + 1]])
                              for (_, h, w), c in zip(sides, cuts))
            every = np.union1d(x, y)
            a, b = np.zeros(len(every)), np.zeros(len(every))
            a[np.searchsorted(every, x)], b[np.searchsorted(every, y)] = n, m
            out.append(probability_jaccard(a, b))
    return pd.Series(out, dtype=float)


def regrouped(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after links (a, b) between roots, or nodes that it doesn't have yet."""
    moved = saved(components(links), "moved_roots")
    now = moved.select(F.col("node").alias("root"), F.col("root").alias("now"))
    return saved(roots.join(now, "root", "left").select("node", F.coalesce("now", "root").alias("root"))
                 .union(moved.join(roots, "node", "left_anti").select("node", "root")), "group_roots")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The id of every document, of its group, which is the least id in it, and a hash of the text."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("node"),
                       F.col(text).alias("text"))
    signed = saved(rows.mapInArrow(band_keys, "id long, node long, bands array<long>, sketch binary"), "signatures")
    usable = signed.where("id is not null and bands is not null")
    texts = usable.groupBy("node").agg(F.min_by("bands", "id").alias("bands"))
    # Shuffled once for both the sizes of the buckets and their members.
    banded = texts.select("node", F.posexplode("bands").alias("band", "key")).repartition("band", "key")
    shared = banded.groupBy("band", "key").agg(F.min("node").alias("hub"), F.count("node").alias("n")) \
        .where("n > 1").drop("n")
    members = saved(banded.join(shared, ["band", "key"]), "band_members")
    nodes = usable.groupBy("node").agg(F.min("id").alias("id"))
    sketches = saved(usable.join(members.select("node").distinct(), "node", "left_semi")
                     .groupBy("node").agg(F.min("sketch").alias("sketch")), "sketches")
    least = least_agreement(threshold)

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b, and more) whose texts are similar enough."""
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                       .join(nodes, "node"), "candidate_nodes")
        found = rows.join(wanted, ["id", "node"]).select("node", "text")
        one = found.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        two = found.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        return saved(pairs.join(two, "b").join(one, "a")
                     .where(similarity("text_a", "text_b") >= threshold).select(*pairs.columns), "links")

    def left(roots: DataFrame, nearest: bool) -> DataFrame:
        """Pairs that may be similar among the texts of a bucket that have different roots.

        With ``nearest``, one pair for each text, with the text that it agrees with most.
        """
        placed = members.join(roots, "node", "left") \
            .select("band", "key", "node", F.coalesce("root", "node").alias("root"))
        mixed = placed.groupBy("band", "key").agg(
            F.count("node").alias("n"), F.bit_xor(F.xxhash64("node")).alias("texts"),
            F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        once = mixed.groupBy("texts", "n").agg(F.min(F.struct("band", "key")).alias("bucket")) \
            .select("bucket.*", F.ceil(F.col("n") / _BLOCK).alias("blocks"))
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        tried = saved(placed.join(once, ["band", "key"]).withColumn("block", block)
                      .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                      .select(F.xxhash64("band", "key", F.least("block", "other"), F.greatest("block", "other"))
                              .alias("place"), "block", "node", "root"), "tried_texts")
        tasks = tried.count() // _TASK_ROWS + 1
        known, registers = sketches, BANDS * ROWS
        if not nearest:
            wanted = saved(tried.select("node").distinct().join(nodes, "node"), "fine_nodes")
            texts_left = rows.join(wanted, ["id", "node"]).dropDuplicates(["node"]).select("node", "text")
            known, registers = texts_left.mapInArrow(fine_sketches, "node long, sketch binary"), FINE
        enough = least_agreement(threshold, registers)
        found = tried.join(known, "node").groupBy(F.pmod("place", F.lit(tasks))).applyInArrow(
            lambda table: alike(table, registers, enough, nearest), "a long, b long, root_a long, root_b long, agreed long")
        if nearest:
            found = found.groupBy("a").agg(F.max(F.struct("agreed", "b", "root_a", "root_b")).alias("best")) \
                .select("a", "best.*")
        ends = [F.struct(F.col(side).alias("node"), F.col(f"root_{side}").alias("root")) for side in "ab"]
        pair = found.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
        return saved(pair.select(F.col("low.node").alias("a"), F.col("high.node").alias("b"),
                                 F.col("low.root").alias("root_a"), F.col("high.root").alias("root_b"))
                     .distinct(), "candidates")

    pairs = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    one = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("one"))
    two = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("two"))
    links = linked(saved(pairs.join(two, "b").join(one, "a").where(agreement("one", "two") >= least)
                         .select("a", "b"), "candidates"))
    roots = saved(components(links), "group_roots")
    for nearest in (True, True, False):  # large groups grow together before every pair that is left is tried
        links = linked(left(roots, nearest))
        if not links.isEmpty():
            roots = regrouped(roots, links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    member = F.col("bands").isNotNull() & F.col("id").isNotNull()
    placed = signed.select("id", F.col("node").alias("text_hash"), F.when(member, F.col("node")).alias("node")) \
        .join(roots, "node", "left").select("id", "text_hash", F.coalesce("root", "node").alias("root"))
    groups = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("group_id"))
    return placed.join(groups, "root", "left").select(
        F.col("id").alias(key), F.coalesce("group_id", "id").alias("group_id"), "text_hash")
