"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A text is normalised through the model's compiled character map: at each place the longest
entry that matches is replaced, and every normalised byte remembers where its source begins.
Pieces never reach over the start of a word, so each word is encoded once per worker and its
pieces and spans are used again wherever the word returns.

Defined results: a null text is encoded as an empty one, which has no pieces; repeated rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

_SPACE = "▁"
_CACHED_WORDS = 250_000
_ROWS = 200  # texts encoded at a time

# Blanks and the word after them; the mark itself may stand in a text, too.
_word = re.compile(f"[ {_SPACE}]*[^ {_SPACE}]+|[ {_SPACE}]+")


class CharacterMap:
    """The compiled map of a model: a double-array trie of source bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` has at ``at``."""
        if not self.units:
            return None
        found, node = None, self._child(0)
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[end]:
                break
            leaf = self.units[node] >> 8 & 1
            node ^= self._child(node)
            if leaf:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source offset of each of its bytes and of its end."""
        data, out, source, at = text.encode(), bytearray(), array("i"), 0
        while at < len(data):
            size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, new = self.longest(data, at) or (size, data[at:at + size])
            out += new
            source.extend([at] * len(new))
            at += size
        return out.decode(), np.array([*source, at], np.int32)


class Encoder:
    """Encodes texts with one model; keeps the words it has met, up to a fixed number."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        rules = proto.normalizer_spec
        if rules.remove_extra_whitespaces or any(
                _SPACE in p.piece.lstrip(_SPACE) for p in proto.pieces):
            raise ValueError("words of this model can't be encoded one by one")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.first = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        self.by_word = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode())
                               for p in proto.pieces], np.int32)
        self.spaces = np.array([p.piece.count(_SPACE) for p in proto.pieces], np.int32)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of each text the ids, and the offsets in UTF-8 at which the pieces' sources end."""
        sources = [self.characters.normalise(t) if t and self.characters.units else (t, None)
                   for t in texts]
        split = [_word.findall(self.first + t) if t else [] for t, _ in sources]
        needed = set().union(*split)
        new = needed - self.words.keys()
        if len(self.words) + len(new) > _CACHED_WORDS:
            self.words.clear()
            new = needed
        new = list(new)
        for word, ids in zip(new, self.by_word.encode(new, num_threads=1)):
            self.words[word] = array("i", ids).tobytes()
        for (text, source), words in zip(sources, split):
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
            yield ids, self._ends(ids, text, source)

    def _ends(self, ids: np.ndarray, text: str, source: np.ndarray | None) -> np.ndarray:
        """Where the source of each piece ends; pieces lie side by side in the normalised text."""
        ends = np.cumsum(self.sizes[ids] - 2 * self.spaces[ids], dtype=np.int32) - len(self.first)
        if _SPACE in text:  # a mark of the text itself has three bytes, a blank has one
            data = np.frombuffer(text.encode(), np.uint8)
            marks = np.zeros(len(data), bool)
            marks[[m.start() for m in re.finditer(_SPACE.encode(), text.encode())]] = True
            short = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]]) \
                if marks.any() else None
            size = np.diff(short) - 2 * marks[short[:-1]]
            ends = short[np.searchsorted(np.append(0, np.cumsum(size)), ends)].astype(np.int32)
        return ends if source is None else source[ends]


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with piece_ids, piece_ends and decoded, which replace columns of these names.

    Piece ``i`` stands for the bytes from ``piece_ends[i - 1]`` (0 for the first) to
    ``piece_ends[i]`` of the text in UTF-8; ``decoded`` is what the library makes of the ids.
    Begin and end marks are not added.
    """
    new = T.StructType().add("piece_ids", T.ArrayType(T.IntegerType())) \
        .add("piece_ends", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    kept = [f for f in docs.schema if f.name not in new.names]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):  # pieces need far more room than texts
                part = batch.slice(start, _ROWS)
                found = list(encoder.encode([t or "" for t in part[text].to_pylist()]))
                columns = [part[f.name] for f in kept]
                for k in range(2):
                    offsets = np.cumsum([0, *(len(f[k]) for f in found)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, np.concatenate([f[k] for f in found])))
                columns.append(pa.array([encoder.model.decode(ids.tolist()) if len(ids) else ""
                                         for ids, _ in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + new.names)

    return docs.mapInArrow(encode_batches, T.StructType(kept + new.fields))
