"""Phrases whose words stand together far more often than apart, by merged stripes.

A stripe belongs to a prefix and counts each word that follows it.  Workers make the stripes of
a few megabytes of text at a time; stripes of one prefix are then merged element by element.
Merged stripes of single words hold how often each word and each pair occurs, those of pairs how
often each longer phrase does, and so also which phrases stand mostly inside a longer one.

A prefix that makes up more than 1/10,000 of all words is dealt over several slices by the word
that follows, so no task merges much more than that share.  Pairs are only looked at as prefixes
if they may be frequent: a filter of fixed size tells, which lets some rare ones through but holds
back no frequent one.

Defined results: letters A to Z count as lower-case; a null text has no words; texts without a
language are one language, ``und``; repeated rows count each time; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.llm.saved import saved
from buildrisk.llm.word_arrays import mix, spans
from buildrisk.llm.word_tokens import ended_texts

_PART = 5_000_000  # bytes of text counted at a time
_SHARES = 10_000  # a slice of a stripe holds about one in so many of all words
_MERGED = 1_000_000  # counters merged in one group
_SLOTS = 1 << 26  # bits of the filter for pairs
_TOP_SLICES = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_BLANK = np.isin(np.arange(256), [9, 32])

_STRIPE = "lang string, prefix string, next string, counts array<long>"


def _hash(strings: pa.Array | pd.Series) -> np.ndarray:
    return pd.util.hash_array(np.asarray(strings, dtype=object), categorize=False)


def _slot(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place of a pair of words in the filter, from the three hashes."""
    return mix(mix(mix(lang) + first) + second) % np.uint64(_SLOTS)


@F.pandas_udf(T.LongType())
def pair_slot(lang: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
    """Place of each pair of words in the filter."""
    return pd.Series(_slot(_hash(lang), _hash(first), _hash(second)).astype(np.int64))


def _word_runs(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few megabytes at a time: the distinct words (first: none), and of every word its
    number there, its piece of text and its row.  Parts end where a piece does.
    """
    data, offsets = ended_texts(texts)
    ends = np.flatnonzero(_BREAK[data])
    cuts = ends[np.searchsorted(ends, np.arange(_PART, len(data), _PART))] + 1
    cuts = np.unique([0, *cuts, len(data)])
    for start, stop in zip(cuts, cuts[1:]):
        part = _LOWER[data[start:stop]]
        inside = ~(_BREAK[part] | _BLANK[part])
        starts, stops = spans(inside)
        at = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(at), pa.py_buffer(part[inside])]).dictionary_encode()
        yield (pa.concat_arrays([pa.array([""]), words.dictionary]),
               words.indices.to_numpy().astype(np.int64) + 1, np.searchsorted(ends, start + starts),
               np.searchsorted(offsets, start + starts, "right") - 1)


def _as_stripes(lang: pa.Array, prefix: pa.Array, words: pa.Array, counts: np.ndarray,
                firsts: np.ndarray) -> pa.RecordBatch:
    """Stripes from counters in order; those of each begin at ``firsts``."""
    at = pa.array(np.append(firsts, len(counts)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang, prefix, pc.binary_join(pa.ListArray.from_arrays(at, words), " "),
         pa.ListArray.from_arrays(at, pa.array(counts))],
        names=["lang", "prefix", "next", "counts"])


def _changes(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)


def word_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) to stripes of single words; '' follows the last word of a piece."""
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        for words, ids, piece, row in _word_runs(batch["text"]):
            size = len(words)
            follows = np.append(np.where(piece[1:] == piece[:-1], ids[1:], 0), np.zeros(min(len(ids), 1), int))
            prefix = lang.indices.to_numpy()[row] * size + ids
            codes, counts = np.unique(prefix * size + follows, return_counts=True)
            firsts = _changes(codes // size)
            prefix = codes[firsts] // size
            yield _as_stripes(lang.dictionary.take(pa.array(prefix // size)), words.take(pa.array(prefix % size)),
                              words.take(pa.array(codes % size)), counts, firsts)


def pair_stripes(batches: Iterator[pa.RecordBatch], filter_bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(text, lang) to stripes of pairs of words, without phrases that hold a pair known to be rare."""
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        lang_hash = _hash(lang.dictionary)
        for words, ids, piece, row in _word_runs(batch["text"]):
            hashes, own = _hash(words), lang.indices.to_numpy()[row]
            slot = _slot(lang_hash[own[1:]], hashes[ids[:-1]], hashes[ids[1:]])
            known = filter_bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
            known = (known > 0) & (piece[1:] == piece[:-1])
            at = np.flatnonzero(known[:-1] & known[1:])
            size = len(words)
            pairs, pair = np.unique((own[at] * size + ids[at]) * size + ids[at + 1], return_inverse=True)
            codes, counts = np.unique(pair * size + ids[at + 2], return_counts=True)
            firsts = _changes(codes // size)
            prefix = pairs[codes[firsts] // size]
            names = pc.binary_join_element_wise(words.take(pa.array(prefix // size % size)),
                                                words.take(pa.array(prefix % size)), " ")
            yield _as_stripes(lang.dictionary.take(pa.array(prefix // size // size)), names,
                              words.take(pa.array(codes % size)), counts, firsts)


def _counters(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, word and count of every counter in a table of stripes."""
    words, counts = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (
        pc.split_pattern(table["next"], " "), table["counts"]))
    return pc.list_parent_indices(words).to_numpy(zero_copy_only=False), words.flatten(), counts.flatten().to_numpy()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes with a number of ``slices`` to stripes of one slice each, with its number."""
    for batch in batches:
        row, words, counts = _counters(batch)
        number = batch["slices"].to_numpy()[row]
        slice_ = (_hash(words) % number.astype(np.uint64)).astype(np.int64)
        order = np.lexsort((slice_, row))
        row, slice_ = row[order], slice_[order]
        firsts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (slice_[1:] != slice_[:-1]))[:len(row)])
        own = pa.array(row[firsts])
        out = _as_stripes(batch["lang"].take(own), batch["prefix"].take(own),
                          words.take(pa.array(order)), counts[order], firsts)
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(slice_[firsts])], names=[*out.schema.names, "slice"])


def merged(stripes: DataFrame, totals: DataFrame, least: int) -> DataFrame:
    """(lang, prefix, next, n) of everything that the saved ``stripes`` count at least ``least`` times.

    ``totals`` has the sum of all counts of each prefix as ``n``.
    """
    size = stripes.agg(F.sum(F.size("counts")).alias("counters")).first()["counters"] or 0
    words = totals.agg(F.sum("n").alias("n")).first()["n"] or 0
    hot = totals.where(F.col("n") * _SHARES > words) \
        .select("lang", "prefix", F.ceil(F.col("n") * _SHARES / F.lit(max(words, 1))).alias("slices"))
    marked = stripes.join(F.broadcast(hot), ["lang", "prefix"], "left")  # hot has fewer than _SHARES rows
    dealt = marked.where("slices is null").select(*stripes.columns, F.lit(0).cast("long").alias("slice")) \
        .union(marked.where("slices is not null").mapInArrow(slices, _STRIPE + ", slice long"))

    def merge(table: pa.Table) -> pa.Table:
        row, words, counts = _counters(table)
        row = pa.array(row)
        every = pa.table({"lang": table["lang"].take(row), "prefix": table["prefix"].take(row), "next": words,
                          "n": counts})
        found = every.group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
        return found.filter(pc.greater_equal(found["n_sum"], least)).rename_columns(["lang", "prefix", "next", "n"]) \
            .select(["lang", "prefix", "next", "n"])

    group = F.pmod(F.xxhash64("lang", "prefix", "slice"), F.lit(size // _MERGED + 1))
    return dealt.groupBy(group).applyInArrow(merge, "lang string, prefix string, next string, n long")


def prefix_totals(stripes: DataFrame) -> DataFrame:
    return stripes.groupBy("lang", "prefix").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))


def _filter(pairs: DataFrame) -> np.ndarray:
    """One bit for each place that a pair (lang, prefix, next) has; at most _SLOTS bits are collected."""
    slot = pairs.select(pair_slot("lang", "prefix", "next").alias("slot"))
    found = slot.groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
    bits = np.zeros(_SLOTS // 64, np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _score(a: str, left: str, right: str) -> Column:
    """Exact for counts of up to 16 digits; never over 1,000,000."""
    a, left, right = (f"cast({x} as decimal(19, 0))" for x in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs (at least ``least`` times), ``l`` and ``r`` how often the
    two parts do between which it is weakest, ``n`` the number of all words, and ``score`` is
    floor(1000000 * a * a / (l * r)).  Phrases stay out if half of their occurrences or more are
    within one longer phrase.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    single = saved(rows.mapInArrow(word_stripes, _STRIPE), "word_stripes")
    totals = saved(prefix_totals(single), "word_totals")
    pairs = saved(merged(single, totals, least).where("next <> ''"), "word_pairs")
    shared = docs.sparkSession.sparkContext.broadcast(_filter(pairs))
    double = saved(rows.mapInArrow(lambda batches: pair_stripes(batches, shared.value), _STRIPE), "pair_stripes")
    triples = saved(merged(double, prefix_totals(double), least), "word_triples")

    words = totals.where(F.col("n") >= least)
    phrases = pairs.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "n")

    def counted(df: DataFrame, counts: DataFrame, column: str, name: str) -> DataFrame:
        """``df`` with how often the phrase in ``column`` occurs, as ``name``."""
        return df.join(counts.toDF("lang", column, name), ["lang", column])

    two = counted(counted(pairs.withColumnRenamed("n", "a"), words, "prefix", "l"), words, "next", "r") \
        .select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "a",
                F.struct(_score("a", "l", "r").alias("score"), F.lit(1).alias("k"), "l", "r").alias("cut"))
    three = triples.select(
        "lang", F.col("prefix").alias("start"), F.substring_index("prefix", " ", 1).alias("first"),
        F.concat_ws(" ", F.substring_index("prefix", " ", -1), "next").alias("rest"), F.col("next").alias("last"),
        F.col("n").alias("a"))
    for counts, column, name in ((words, "first", "l1"), (phrases, "rest", "r1"), (phrases, "start", "l2"),
                                 (words, "last", "r2")):
        three = counted(three, counts, column, name)
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                     F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = saved(three.select("lang", "start", "rest", F.concat_ws(" ", "first", "rest").alias("phrase"), "a",
                               F.least(*cuts).alias("cut")), "three_word_phrases")
    around = three.select("lang", F.explode(F.array("start", "rest")).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = two.join(around, ["lang", "phrase"], "left").where("around is null or 2 * around < a").drop("around") \
        .union(three.select("lang", "phrase", "a", "cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slice_ = F.pmod(F.xxhash64("phrase"), F.lit(_TOP_SLICES))
    first = kept.withColumn("slice", slice_) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))) \
        .where(F.col("rank") <= top)
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
