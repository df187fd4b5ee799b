"""Documents packed into as few training sequences of one length as possible.

Only the number of documents of each length matters for the plan.  Patterns of one to three
lengths that fill a sequence exactly get repeat counts by non-negative least squares, so that
together they use up the histogram; the counts are rounded to whole ones that it can serve.  What is
left is packed from long to short, each into the sequence where it leaves least room.  The plan
consists of lengths and repeat counts, so it is small however many documents there are.

Every document then takes the place that belongs to its length and to its number among those of
this length.  These numbers come from the counts of each task that wrote the encoded documents, so
no task sees all documents of a length.

Defined results: a null text is an empty one, which is its end mark alone; only documents longer
than a sequence are cut, into whole sequences and a rest; repeated rows are packed each; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buildrisk.llm.saved import saved
from buildrisk.llm.word_arrays import WHITE_SPACE, spans
from buildrisk.llm.word_tokens import BYTE_LETTERS, WordTokens, ended_texts, small_parts, take_runs, tokenizer_words

END = 0  # id after each document
_latin = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")
_NONE, _LETTER, _DIGIT, _MARK, _ANY = range(5)
_KINDS = np.full(256, _MARK, np.int8)
_KINDS[WHITE_SPACE] = _NONE
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KINDS[ord("0"):ord("9") + 1] = _DIGIT
_KINDS[[ord("'"), *range(28, 32), *range(128, 256)]] = _ANY
_ROUNDS = 200


def repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to three lengths that fill a sequence, and how often to use each.

    ``histogram[n]`` is the number of documents of length ``n``; its last entry is for those that
    fill a sequence alone.  Patterns are rows of lengths, with 0 for none.
    """
    size = len(histogram) - 1
    have = np.flatnonzero(np.append(1, histogram[1:]))
    one, two = (x.ravel() for x in np.meshgrid(have, have, indexing="ij"))
    three = size - one - two
    fits = (one >= two) & (two >= three) & (three >= 0)
    fits[fits] = (three[fits] == 0) | (histogram[three[fits]] > 0)
    patterns = np.stack([one[fits], two[fits], three[fits]], axis=1)
    goal = histogram.astype(float)
    goal[0] = 0

    def gain(lengths: np.ndarray) -> np.ndarray:
        return lengths[patterns[:, 0]] + lengths[patterns[:, 1]] + lengths[patterns[:, 2]]

    counts, wanted = np.ones(len(patterns)), gain(goal)
    for _ in range(_ROUNDS):  # each step lowers the squared error and keeps all counts positive
        used = sum(np.bincount(patterns[:, k], counts, size + 1) for k in range(3))
        used[0] = 0
        counts *= wanted / np.maximum(gain(used), 1e-300)
    left, whole = histogram.tolist(), np.zeros(len(patterns), np.int64)
    order = np.argsort(-counts, kind="stable")
    for k, lengths, count in zip(order.tolist(), patterns[order].tolist(), (counts[order] + 0.5).tolist()):
        need = [n for n in lengths if n]
        most = min(left[n] // need.count(n) for n in need)
        if most := min(most, int(count)):
            whole[k] = most
            for n in need:
                left[n] -= most
    return patterns[whole > 0], whole[whole > 0]


def plan(histogram: np.ndarray, patterns: bool = True) -> np.ndarray:
    """Places for all documents of a histogram of lengths, in order of length and number.

    Columns: length, first number among the documents of this length, first sequence, how many
    stand side by side in each sequence, and where in the sequence the first of them begins.
    """
    size = len(histogram) - 1
    left, places, sequences = histogram.copy(), [], 0
    left[0] = 0
    taken = np.zeros(size + 1, np.int64)

    def place(length: int, count: int, first: int, together: int, offset: int) -> None:
        places.append((length, taken[length], first, together, offset))
        taken[length] += count
        left[length] -= count

    for lengths, count in zip(*repeat_counts(left)) if patterns else ():
        offset = 0
        for length in lengths[lengths > 0].tolist():
            place(length, count, sequences, 1, offset)
            offset += length
        sequences += int(count)
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # open sequences: first, count
    for length in np.flatnonzero(left)[::-1].tolist():
        room = length
        while left[length]:
            while room < size and not rooms[room]:
                room += 1
            together, documents = room // length, int(left[length])
            if rooms[room]:
                first, count = rooms[room].pop()
            else:
                first, count = sequences, -(-documents // together)
                sequences += count
            full = min(count, documents // together)
            if full:
                place(length, full * together, first, together, size - room)
                rooms[room - together * length].append((first, full))
            rest = documents - full * together
            if full < count and rest:
                place(length, rest, first + full, rest, size - room)
                rooms[room - rest * length].append((first + full, 1))
                full += 1
            if full < count:
                rooms[room].append((first + full, count - full))
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _lower_case_words(tokenizer: Tokenizer):
    """Encodes words with a byte-level tokenizer that ignores case.

    Words of Latin letters go to its model at once, which is quicker.
    """
    tokenize, encode_all = tokenizer.model.tokenize, tokenizer_words(tokenizer)
    letters = {byte: letter for letter, byte in BYTE_LETTERS.items()}

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        latin = np.fromiter((_latin.fullmatch(w) is not None for w in words), bool, len(words))
        found = [tokenize(w.lower().encode().decode("latin-1").translate(letters)) for w in compress(words, latin)]
        others, counts = encode_all(list(compress(words, ~latin)))
        ids = np.append(np.fromiter((t.id for t in chain.from_iterable(found)), np.int32), others)
        counts = np.append(np.fromiter(map(len, found), np.int64, len(found)), counts)
        place = np.empty(len(words), np.int64)
        place[np.argsort(~latin, kind="stable")] = np.arange(len(words))
        return take_runs(ids, (np.cumsum(counts) - counts)[place], counts[place]), counts[place]

    return encode


@lru_cache(maxsize=2)
def _word_tokens(tokenizer_file: str) -> tuple[WordTokens, re.Pattern]:
    """The tokenizer, and where its special tokens stand in a text."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ignores_case = [t.id for t in tokenizer.model.tokenize("words")] == tokenizer.encode("WORDS", add_special_tokens=False).ids
    special = sorted((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return WordTokens((_lower_case_words if ignores_case else tokenizer_words)(tokenizer)), \
        re.compile(b"|".join(map(re.escape, special)) or b"(?!)")


def _word_spans(data: np.ndarray, special: re.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, single digits and runs of other marks.

    The tokenizer cuts there in any case.  An apostrophe may begin an ending such as 's, and what
    letters outside ASCII are is for the tokenizer to say, so these are never cut from others.
    """
    kind = _KINDS[data]
    starts, ends = spans(kind != _NONE)
    inner = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) + 1
    inner = inner[(np.minimum(kind[inner], kind[inner - 1]) > _NONE) & (np.maximum(kind[inner], kind[inner - 1]) < _ANY)]
    for found in special.finditer(data):
        inner = inner[(inner <= found.start()) | (inner >= found.end())]
    return np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))


def _numbers(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number of each piece among those of its length; ``seen`` counts those that came before."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = seen[ordered] + np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
    seen += np.bincount(lengths, minlength=len(seen))
    return numbers


def encoded_pieces(docs: DataFrame, tokenizer_file: str, size: int, key: str, text: str) -> DataFrame:
    """Pieces of up to ``size`` ids of all documents.

    ``tokens`` holds the ids as unsigned 32-bit numbers, and ``number`` counts the pieces of equal
    length that the same ``task`` wrote before.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokens, special), seen = _word_tokens(tokenizer_file), np.zeros(size + 1, np.int64)
        for part in small_parts(batches, "text"):
            data, offsets = ended_texts(part["text"])
            starts, ends = _word_spans(data, special)
            ids, counts = tokens.ids(data, starts, ends)
            row = np.searchsorted(offsets, starts, "right") - 1
            lengths = np.bincount(row, counts, part.num_rows).astype(np.int64)
            ids = np.insert(ids, np.cumsum(lengths), END)
            lengths += 1
            pieces = -(-lengths // size)
            row = np.repeat(np.arange(part.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(size, lengths[row] - piece * size)
            at = (np.append(0, np.cumsum(length)) * 4).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part["key"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size),
                 pa.array(length), data, pa.array(np.full(len(row), TaskContext.get().partitionId(), np.int64)),
                 pa.array(_numbers(length, seen))],
                names=["key", "piece", "start", "length", "tokens", "task", "number"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, "
                                   "length long, tokens binary, task long, number long")


def packed(docs: DataFrame, tokenizer_file: str, size: int = 2048, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence of ``size`` ids.

    Columns: ``key``, piece, start (ids of the document before it), length, tokens (unsigned
    little-endian 32-bit ids), sequence_id and offset.
    """
    pieces = saved(encoded_pieces(docs, tokenizer_file, size, key, text), "encoded_pieces")
    counts = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "length_counts")
    found = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # at most ``size`` rows
    histogram = np.zeros(size + 1, np.int64)
    histogram[found["length"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(plan(histogram))  # bounded by ``size``, not by documents

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, first, sequence, together, offset = shared.value.T
        at = np.searchsorted(length << 48 | first, lengths.to_numpy() << 48 | numbers.to_numpy(), "right") - 1
        beyond = numbers.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + beyond // together[at],
                             "offset": offset[at] + beyond % together[at] * length[at]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return pieces.join(earlier, ["task", "length"]) \
        .withColumn("place", place("length", F.col("number") + F.col("earlier"))) \
        .select(F.col("key").alias(key), "piece", "start", "length", "tokens", "place.*")
