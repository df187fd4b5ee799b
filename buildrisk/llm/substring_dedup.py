"""Removal of passages that an earlier document has already.

Every text is cut into blocks of words side by side, and the blocks are the anchors: wherever a
passage repeats, the copy holds a whole block of the other text.  All rolling windows of a
block's length are looked up among the anchors of all documents.  Around the hits, windows of
the full length are compared by a 128-bit key for which the smallest document is kept, so a hit
grows to the longest repeat without a row for each pair of documents.

Texts are dealt into chunks by hash, each small enough for a task.  A chunk sends each distinct
key once, as packed numbers, to the task that owns the key; a passage that a third of all
documents share is therefore one entry per chunk.

Defined results: a null or empty text has no words and loses none; documents with equal ids
don't shorten each other; a document without id neither loses words nor takes any; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.llm.word_arrays import Words

_CHUNK_CHARS = 8_000_000
_OWNER_CHARS = 16_000_000  # of text whose keys meet in one task
_ANCHOR_BYTES = 5  # of a key beside its owner; a wrong hit is found out by the full window
_LAST = np.iinfo(np.int64).max


def _pack(values: np.ndarray, size: int = 8) -> bytes:
    """Numbers as planes of their lowest ``size`` bytes, which compress well when in order."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _unpack(data: bytes, size: int = 8, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :size] = planes.T
    return out.view(kind).ravel()


def _by_owner(keys: np.ndarray, owners: int) -> Iterator[tuple[int, slice]]:
    """Owner and place of its keys; their upper 24 bits name the owner, and they are in order."""
    starts = np.searchsorted(keys, np.arange(owners + 1, dtype=np.uint64) << np.uint64(40))
    yield from ((k, slice(a, b)) for k, (a, b) in enumerate(zip(starts, starts[1:])) if b > a)


def _anchor_keys(hashes: np.ndarray, owners: int) -> np.ndarray:
    return (hashes % np.uint64(owners) << np.uint64(40)) | hashes >> np.uint64(24)


class _Chunk:
    """The words of a chunk, and the id of each text (the largest number: none)."""

    def __init__(self, table: pa.Table, window: int):
        self.words = Words(table["text"])
        ids = table["id"].combine_chunks()
        self.known = np.array(ids.is_valid())
        self.ids = np.array(ids.fill_null(_LAST), np.int64)
        self.window, self.block = window, (window + 1) // 2

    def anchors(self, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and key of every window of a block's length, and whether it is a block."""
        at, hashes = self.words.windows(self.block)
        own = self.known[self.words.text[at]]
        at, hashes = at[own], hashes[own]
        fixed = (at - self.words.firsts[self.words.text[at]]) % self.block == 0
        return at, _anchor_keys(hashes, owners), fixed

    def full(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and both halves of the key of every full window."""
        at, one = self.words.windows(self.window, 3)
        own = self.known[self.words.text[at]]
        return at[own], one[own], self.words.windows(self.window, 5)[1][own]

    def smallest(self, at: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Places of the first of equal keys, in order, each in the smallest document."""
        order = np.lexsort((self.ids[self.words.text[at]], two, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
        return order[new]


def _empty(schema: pa.Schema) -> pa.Table:
    return schema.empty_table()


_PARTS = pa.schema([("owner", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()),
                    ("marks", pa.binary()), ("ids", pa.binary())])
_PARTS_DDL = "owner long, chunk long, keys binary, marks binary, ids binary"


def _rows(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_PARTS.names, r)) for r in rows], _PARTS)


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per document: id, n_words, n_removed, and as text the kept words joined by blanks.

    A word goes if one of the windows of ``window`` words around it also starts in a document
    with a smaller id.
    """
    total = docs.agg(F.sum(F.char_length(text))).first()[0] or 0
    chunks, owners = total // _CHUNK_CHARS + 1, total // _OWNER_CHARS + 1
    dealt = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                        F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk"))

    def send_anchors(table: pa.Table) -> pa.Table:
        _, keys, fixed = _Chunk(table, window).anchors(owners)
        blocks = np.unique(keys[fixed])
        keys = np.unique(keys)
        marks = np.isin(keys, blocks, assume_unique=True)
        chunk = table["chunk"][0].as_py()
        return _rows([(k, chunk, _pack(keys[s], _ANCHOR_BYTES), np.packbits(marks[s]).tobytes(), b"")
                      for k, s in _by_owner(keys, owners)])

    def shared_anchors(table: pa.Table) -> pa.Table:
        """Of each chunk the keys that another chunk has, too, where one of them is a block."""
        parts = [_unpack(x.as_py(), _ANCHOR_BYTES) for x in table["keys"]]
        marks = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(p)).astype(bool)
                 for x, p in zip(table["marks"], parts)]
        every = np.sort(np.concatenate(parts))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        blocks = np.unique(np.concatenate([p[m] for p, m in zip(parts, marks)]))
        shared = np.intersect1d(twice, blocks, assume_unique=True)
        found = [(table["owner"][0].as_py(), c.as_py(), np.intersect1d(p, shared, assume_unique=True))
                 for c, p in zip(table["chunk"], parts)]
        return _rows([(k, c, _pack(p, _ANCHOR_BYTES), b"", b"") for k, c, p in found if len(p)])

    def send_windows(texts: pa.Table, hits: pa.Table) -> pa.Table:
        """The full windows around the hits of a chunk, with their smallest document."""
        if not texts.num_rows or not hits.num_rows:
            return _empty(_PARTS)
        chunk = _Chunk(texts, window)
        at, keys, _ = chunk.anchors(owners)
        shared = np.concatenate([_unpack(x.as_py(), _ANCHOR_BYTES) | np.uint64(k.as_py() << 40)
                                 for k, x in zip(hits["owner"], hits["keys"])])
        hit = np.zeros(len(chunk.words.hashes) + 1, np.int64)
        hit[at[np.isin(keys, shared)] + 1] = 1
        before = np.cumsum(hit)
        at, one, two = chunk.full()
        near = before[at + window - chunk.block + 1] > before[at]
        at, one, two = at[near], one[near], two[near]
        first = chunk.smallest(at, one, two)
        one, two, ids = one[first], two[first], chunk.ids[chunk.words.text[at[first]]]
        owner = (one % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(owners + 1))
        name = texts["chunk"][0].as_py()
        return _rows([(k, name, _pack(one[s]), _pack(two[s]), _pack(ids[s])) for k in range(owners)
                      if len(s := order[starts[k]:starts[k + 1]])])

    def smallest_documents(table: pa.Table) -> pa.Table:
        """Of each chunk the full windows that start in a smaller document of another chunk."""
        parts = [tuple(map(_unpack, (k.as_py(), m.as_py(), i.as_py())))
                 for k, m, i in zip(table["keys"], table["marks"], table["ids"])]
        one, two, ids = map(np.concatenate, zip(*parts))
        ids = ids.view(np.int64)
        part = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        order = np.lexsort((ids, two, one))
        one, two, ids, part = one[order], two[order], ids[order], part[order]
        new = np.ones(len(one), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        least = ids[new][np.cumsum(new) - 1]
        late = least < ids
        owner = table["owner"][0].as_py()
        return _rows([(owner, c.as_py(), _pack(one[s]), _pack(two[s]), _pack(least[s]))
                      for k, c in enumerate(table["chunk"])
                      if len(s := np.flatnonzero(late & (part == k)))])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        chunk = _Chunk(texts, window)
        words = chunk.words
        at, one, two = chunk.full()
        if found.num_rows:
            more = [np.concatenate([_unpack(x.as_py()) for x in found[c]]) for c in ("keys", "marks", "ids")]
        else:
            more = [np.zeros(0, np.uint64)] * 3
        own = chunk.ids[words.text[at]]
        ids = np.append(own, more[2].view(np.int64))
        one, two = np.append(one, more[0]), np.append(two, more[1])
        order = np.lexsort((ids, two, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
        least = np.empty(len(order), np.int64)
        least[order] = ids[order][new][np.cumsum(new) - 1]
        late = at[least[:len(at)] < own]
        covered = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(covered, late, 1)
        np.add.at(covered, late + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        data = memoryview(words.data)
        removed, kept = [], []
        for start, end in zip(words.firsts, words.firsts[1:]):
            keep = start + np.flatnonzero(~gone[start:end])
            removed.append(end - start - len(keep))
            kept.append(b" ".join(
                [data[a:b] for a, b in zip(words.starts[keep].tolist(), words.ends[keep].tolist())]))
        return pa.table({"id": texts["id"], "n_words": np.diff(words.firsts),
                         "n_removed": np.array(removed, np.int64), "text": pa.array(kept, pa.binary()).view(pa.string())})

    def per_chunk(right: DataFrame):
        return dealt.groupBy("chunk").cogroup(right.groupBy("chunk"))

    anchors = dealt.groupBy("chunk").applyInArrow(send_anchors, _PARTS_DDL)
    hits = anchors.groupBy("owner").applyInArrow(shared_anchors, _PARTS_DDL)
    windows = per_chunk(hits).applyInArrow(send_windows, _PARTS_DDL)
    found = windows.groupBy("owner").applyInArrow(smallest_documents, _PARTS_DDL)
    return per_chunk(found).applyInArrow(
        cut, "id long, n_words long, n_removed long, text string") \
        .withColumnsRenamed({"id": key, "text": text})
