"""Token ids of many texts at once, with each word encoded only once per worker.

This holds for tokenizers that never join or change letters across the start of a word.  Where
words start is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from buildrisk.llm.word_arrays import utf8

_PART = 3_000_000  # bytes of text handled at a time
_CACHED_BYTES = 12_000_000  # of different words; their ids and places take about ten times as much
_WORDS = 10_000  # encoded at a time

# Byte-level vocabularies write printable bytes as themselves, the others as letters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in _PRINTABLE} | {
    256 + k: b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def small_parts(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few megabytes of ``text`` at a time; a longer text comes alone."""
    for batch in batches:
        before = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(before, np.arange(0, before[-1] if len(before) else 0, _PART))
        cuts = np.unique([0, *cuts, batch.num_rows])
        for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
            yield batch.slice(start, end - start)


def ended_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (null: empty), each with a line feed after it, and where each begins."""
    end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    return utf8(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, nothing))


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class Runs:
    """Many short arrays, kept in one."""

    def __init__(self, dtype: type):
        self.values, self.starts, self.sizes = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.append(self.starts, len(self.values) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.values = np.append(self.values, values)

    def take(self, at: np.ndarray) -> np.ndarray:
        return take_runs(self.values, self.starts[at], self.sizes[at])


class Known:
    """Gives a number to each key it meets, and forgets all once they take too much room."""

    def __init__(self):
        self.numbers: dict = {}
        self.held = 0

    def full(self, keys: pa.Array) -> bool:
        """Whether ``keys`` are too many to keep besides the others, which are then forgotten."""
        self.held += keys.nbytes
        if self.held > _CACHED_BYTES:
            self.numbers, self.held = {}, keys.nbytes
            return True
        return False

    def find(self, keys: list) -> tuple[np.ndarray, list]:
        """Number of each of the different ``keys``, and those that are new, in order."""
        new = [k for k in keys if k not in self.numbers]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys)), new


def tokenizer_words(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words with a tokenizer of the tokenizers library."""
    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS):
            some = words[start:start + _WORDS]
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        return np.concatenate(ids), np.concatenate(counts)

    return encode


class WordTokens:
    """Encodes words with ``encode``, which gives the ids of all words and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.words, self.tokens = Known(), Runs(np.int32)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words between ``starts`` and ``ends`` of UTF-8 ``data``, and how many each has.

        Words follow each other in order and don't overlap.
        """
        sizes = ends - starts
        at = np.append(0, np.cumsum(sizes))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(at), pa.py_buffer(take_runs(data, starts, sizes))]).dictionary_encode()
        if self.words.full(words.dictionary):
            self.tokens = Runs(np.int32)
        number, new = self.words.find(words.dictionary.to_pylist())
        self.tokens.add(*self.encode(new))
        number = number[words.indices.to_numpy()]
        return self.tokens.take(number), self.tokens.sizes[number]
