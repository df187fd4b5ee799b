"""Tokens of two tokenizers of one text, aligned where both end at the same byte.

Both tokenizers encode the whole text.  Where tokens of both begin with a blank at the same byte,
the tokens before them end together, so the text can be cut there: each window between two such
anchors is a pair of id tuples, and equal windows are aligned only once per worker.

Two linked tokens end together, so the bytes of one are the end of the other's.  The number of
pairs of ids that can be linked is therefore bounded by the vocabularies, whatever the corpus.

Defined results: a text has no tokens if it is null or empty, or if the bytes of either
tokenizer's tokens are not a blank and the text; strings of special tokens are plain text;
repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from buildrisk.llm.word_arrays import WHITE_SPACE
from buildrisk.llm.word_tokens import BYTE_LETTERS, Known, Runs, WordTokens, ended_texts, small_parts, take_runs, tokenizer_words

_BLANK = ord(" ")
# White space, and the first bytes of letters outside ASCII that may be white space.
_MAYBE_SPACE = WHITE_SPACE | np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.blank = np.array([t[:1] == b" " for t in tokens])

    def matches(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text, ``counts`` of them, are the text's bytes."""
        sizes, firsts = self.sizes[ids], np.append(0, np.cumsum(counts))
        ends = np.append(0, np.cumsum(sizes))[firsts]
        same = np.diff(ends) == np.diff(offsets)
        token = np.repeat(same, counts)
        text = np.repeat(same, np.diff(offsets))
        differ = take_runs(self.data, self.starts[ids[token]], sizes[token]) != data[text]
        wrong = np.zeros(len(same), bool)
        wrong[np.repeat(np.arange(len(same)), np.diff(offsets))[text][differ]] = True
        return same & ~wrong


def byte_tokenizer(path: str) -> tuple[WordTokens, Vocabulary]:
    """A byte-level tokenizer whose tokens never reach over a blank before a letter."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, k in ids.items():
        tokens[k] = bytes(BYTE_LETTERS[ord(c)] for c in token) if all(ord(c) in BYTE_LETTERS for c in token) else b""
    return WordTokens(tokenizer_words(tokenizer)), Vocabulary(tokens)


def piece_tokenizer(path: str) -> tuple[WordTokens, Vocabulary]:
    """A SentencePiece tokenizer, without the blank that it puts before a text."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    if proto.normalizer_spec.remove_extra_whitespaces or not proto.normalizer_spec.add_dummy_prefix:
        raise ValueError("this model can't encode a text word by word")
    proto.normalizer_spec.add_dummy_prefix = False
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    tokens = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
              if p.type in (p.NORMAL, p.USER_DEFINED) else b"" for p in proto.pieces]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return WordTokens(encode), Vocabulary(tokens)


def groups_of(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of both kinds of the same bytes, in groups that end where both end.

    Gives which tokens of either kind are the last of their group, and for all tokens, in order of
    group and then kind, the decimal id with the sign that follows it, as bytes and as sizes.
    """
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    ends = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.int8)
    ends[ends_a] += 1
    ends[ends_b] += 1
    last_a, last_b = ends[ends_a] == 2, ends[ends_b] == 2
    to_a, to_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # tokens up to the end of each group
    place_a = np.arange(len(ids_a)) + np.append(0, to_b)[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(ids_b)) + to_a[np.cumsum(last_b) - last_b]
    ids, signs = np.empty(len(ids_a) + len(ids_b), np.int64), np.empty(len(ids_a) + len(ids_b), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    signs[place_a], signs[place_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    names = _decimals(max(len(a.sizes), len(b.sizes)))
    text, sizes = names.take(ids), names.sizes[ids]
    text[np.cumsum(sizes) - 1] = signs
    return last_a, last_b, text, sizes


@lru_cache(maxsize=1)
def _decimals(count: int) -> Runs:
    """Numbers below ``count`` as text with room for one more sign."""
    names = [b"%d " % k for k in range(count)]
    runs = Runs(np.uint8)
    runs.add(np.frombuffer(b"".join(names), np.uint8), np.fromiter(map(len, names), np.int64, count))
    return runs


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(counts))])


class Windows:
    """Alignments of windows, each made once: the text of the groups, and the links as a << 32 | b."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.known, self.groups, self.links = Known(), Runs(np.uint8), Runs(np.int64)

    def find(self, windows: pa.Array) -> np.ndarray:
        """Place of each window in ``groups`` and ``links``.

        A window is the number of its ids of the first tokenizer, then all ids, as 32-bit numbers.
        """
        coded = windows.dictionary_encode()
        if self.known.full(coded.dictionary):
            self.groups, self.links = Runs(np.uint8), Runs(np.int64)
        number, new = self.known.find(coded.dictionary.to_pylist())
        if new:
            ids = np.frombuffer(b"".join(new), np.int32)
            sizes = np.fromiter(map(len, new), np.int64, len(new)) // 4
            starts = np.cumsum(sizes) - sizes
            n_a = ids[starts].astype(np.int64)
            n_b = sizes - 1 - n_a
            ids_a, ids_b = take_runs(ids, starts + 1, n_a), take_runs(ids, starts + 1 + n_a, n_b)
            last_a, last_b, text, sizes = groups_of(self.a, self.b, ids_a, ids_b)
            self.groups.add(text, _sums(sizes, n_a + n_b))
            self.links.add(ids_a[last_a].astype(np.int64) << 32 | ids_b[last_b], _sums(last_a, n_a))
        return number[coded.indices.to_numpy()]


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> tuple:
    a, b = byte_tokenizer(byte_file), piece_tokenizer(piece_file)
    return a, b, Windows(a[1], b[1])


def _encode(tokens: WordTokens, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> tuple:
    """Ids of all texts, and how many each has; words begin where ``begins`` says and with each text."""
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    ids, counts = tokens.ids(data, starts, np.append(starts[1:], len(data)))
    return ids, np.bincount(np.searchsorted(offsets, starts, "right") - 1, counts, len(offsets) - 1).astype(np.int64)


def _window_ids(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> pa.Array:
    """Each window as bytes: number of its ids in ``a``, these, and those in ``b``."""
    n_a, n_b = np.diff(np.append(first_a, len(a))), np.diff(np.append(first_b, len(b)))
    at = np.append(0, np.cumsum(1 + n_a + n_b))
    out = np.empty(at[-1], np.int32)
    out[at[:-1]] = n_a
    out[np.repeat(at[:-1] + 1 - first_a, n_a) + np.arange(len(a))] = a
    out[np.repeat(at[:-1] + 1 + n_a - first_b, n_b) + np.arange(len(b))] = b
    return pa.Array.from_buffers(pa.large_binary(), len(first_a), [None, pa.py_buffer(at * 4), pa.py_buffer(out)])


def _aligned(texts: pa.Array, byte_file: str, piece_file: str) -> tuple:
    """Of each text the number of tokens of both kinds and the groups; all links, and how many each text has."""
    (bytes_, a), (pieces, b), windows = _tokenizers(byte_file, piece_file)
    data, offsets = ended_texts(texts)
    data = np.concatenate([[_BLANK], data[:-1]]).astype(np.uint8) if len(data) else data
    data[offsets[1:-1]] = _BLANK  # the line feed after a text becomes the blank before the next
    blank = data == _BLANK
    begins = blank & ~_MAYBE_SPACE[np.append(data[1:], _BLANK)]
    ids_a, n_a = _encode(bytes_, data, offsets, begins)
    ids_b, n_b = _encode(pieces, data, offsets, blank & ~np.append(False, blank[:-1]))
    good = a.matches(ids_a, n_a, data, offsets) & b.matches(ids_b, n_b, data, offsets) & (np.diff(offsets) > 1)
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
    texts_at = np.append(0, np.cumsum(np.diff(offsets) * good))

    starts_a, starts_b = np.cumsum(a.sizes[ids_a]) - a.sizes[ids_a], np.cumsum(b.sizes[ids_b]) - b.sizes[ids_b]
    anchors = np.zeros(texts_at[-1] + 1, np.int8)
    anchors[starts_a[a.blank[ids_a]]] += 1
    anchors[starts_b[b.blank[ids_b]]] += 1
    anchors[texts_at[:-1][good]] = 2
    anchors = np.flatnonzero(anchors == 2)
    found = windows.find(_window_ids(ids_a, ids_b, np.searchsorted(starts_a, anchors), np.searchsorted(starts_b, anchors)))
    count = np.diff(np.searchsorted(anchors, texts_at))  # windows of each text
    groups, sizes = windows.groups.take(found), _sums(windows.groups.sizes[found], count)
    groups = np.delete(groups, np.cumsum(sizes)[good] - 1)  # the last sign of each text
    at = np.append(0, np.cumsum(sizes - good))
    groups = pa.Array.from_buffers(pa.large_string(), len(good), [None, pa.py_buffer(at), pa.py_buffer(groups)])
    return n_a, n_b, groups, windows.links.take(found), _sums(windows.links.sizes[found], count)


def align(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, n_a, n_b, groups, n_links, pairs and times.

    ``groups`` has the ids between common ends, as ``a1,a2|b1;a3|b2,b3``.  Each of ``pairs`` stands
    for the tokens a << 32 | b that end a group together, and ``times`` says how often they do.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(rows, "text"):
            n_a, n_b, groups, links, n_links = _aligned(part["text"], byte_file, piece_file)
            counted = [np.unique(x, return_counts=True) for x in np.split(links, np.cumsum(n_links)[:-1])]
            at = pa.array(np.cumsum([0, *(len(p) for p, _ in counted)]), pa.int32())
            pairs, times = map(np.concatenate, zip(*counted))
            yield pa.RecordBatch.from_arrays(
                [part["key"], pa.array(n_a), pa.array(n_b), groups.cast(pa.string()), pa.array(n_links),
                 pa.ListArray.from_arrays(at, pa.array(pairs)),
                 pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))],
                names=["key", "n_a", "n_b", "groups", "n_links", "pairs", "times"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema['key'].dataType.simpleString()}, n_a long, n_b long, "
                                    "groups string, n_links long, pairs array<long>, times array<int>") \
        .withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked, and whether none is more often for its second id."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")) \
        .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = pairs.groupBy(second).agg(F.max("n").alias("most"))
    return pairs.withColumn("b", second).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_best, its links that are best, and count_sum over all its links."""
    table = counts.toPandas().sort_values("pair")  # bounded by the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)))

    @F.pandas_udf("n_best long, count_sum long")
    def count(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        every, n, best = shared.value
        row = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        out = np.zeros((2, len(pairs)), np.int64)
        if len(row):
            at, often = np.searchsorted(every, np.concatenate(list(pairs))), np.concatenate(list(times)).astype(np.int64)
            np.add.at(out[0], row, often * best[at])
            np.add.at(out[1], row, often * n[at])
        return pd.DataFrame({"n_best": out[0], "count_sum": out[1]})

    return aligned.withColumn("found", count("pairs", "times")).select(*aligned.columns, "found.*")
