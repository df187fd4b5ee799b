"""Words of many texts as arrays, so that a batch is hashed without a Python object per word.

The functions work on bytes or code points alike.  A word's hash depends on its units only, so
it is the same in every task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PART = 1 << 20  # units hashed at a time, which bounds memory however long a text is
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ values >> np.uint64(32)


_SPREAD_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(PART, np.uint64)
    up, down = ones * _BASE, ones * _INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _sum_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each span the sum of its spread units times the powers of _BASE."""
    up, down = _powers()
    sums = np.zeros(len(units) + 1, np.uint64)
    spread = _SPREAD_BYTES[units] if units.dtype == np.uint8 else mix(units + np.uint64(1))
    np.cumsum(spread * up[:len(units)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``units``, which holds at most PART of them."""
    return mix(_sum_spans(units, starts, ends))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column (null: empty), and the offset of each text and of the end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


class Words:
    """White-space separated words of a column of texts.

    ``text`` has the row of each word, ``hashes`` its hash, ``starts`` and ``ends`` its bytes in
    ``data``; ``firsts`` has the number of words before each row and, last, of all.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = utf8(column)
        found = []
        for start in range(0, len(self.data), PART):
            units = self.data[start:start + PART]
            inside = ~WHITE_SPACE[units]
            starts, ends = spans(inside)
            cuts = self.offsets[np.searchsorted(self.offsets, start, "right"):
                                np.searchsorted(self.offsets, start + len(units))] - start
            cuts = np.unique(cuts[(cuts > 0) & (cuts < len(units))])
            cuts = cuts[inside[cuts] & inside[cuts - 1]]  # texts that meet without white space
            starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
            found.append((starts + start, ends + start, _sum_spans(units, starts, ends)))
        empty = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
        self.starts, self.ends, sums = map(np.concatenate, zip(*found)) if found else empty
        self.hashes = mix(self._joined(sums))
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.firsts))

    def _joined(self, sums: np.ndarray) -> np.ndarray:
        """Make one word of those that go on in the next part, and return the sums of all words."""
        later = 1 + np.flatnonzero((self.starts[1:] == self.ends[:-1]) & (self.starts[1:] % PART == 0))
        later = later[~np.isin(self.starts[later], self.offsets)]
        for k in later[::-1]:
            power = pow(int(_BASE), int(self.ends[k - 1] - self.starts[k - 1]), 1 << 64)
            sums[k - 1] = (int(sums[k - 1]) + power * int(sums[k])) % (1 << 64)
            self.ends[k - 1] = self.ends[k]
        self.starts, self.ends = np.delete(self.starts, later), np.delete(self.ends, later)
        return np.delete(sums, later)

    def windows(self, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one text."""
        count = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.text[:count] == self.text[size - 1:]) if count else np.zeros(0, int)
        total = np.full(count, seed, np.uint64)
        for k in range(size):
            total = total * _BASE + self.hashes[k:k + count]
        return at, mix(total[at])
