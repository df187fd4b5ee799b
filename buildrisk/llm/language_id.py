"""Language identification with unigram pieces, summed over all segmentations of each word.

A language is a probability for every piece of a fixed public vocabulary.  The probability of
a word is the sum, over all ways to cut it into pieces, of the product of the pieces'
probabilities; a forward pass over the word's letters adds them up.  A text's score is the
product over its words.

Words are runs of letters in lower case with a mark in front.  Defined results: a null text and
a text without a letter get ``und`` with score 0; ties go to the language that sorts first;
repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.llm.word_arrays import hash_spans, mix, spans

UNKNOWN = "und"
_START = "▁"  # stands before the first letter of a word, as in the vocabulary
_LONGEST_WORD = 40  # longer runs of letters are scored in parts of this length
_FLOOR = 1e-7
_PART = 500_000  # characters scored at a time, and half as many as can be hashed
_REMEMBERED = 500_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts; start, length and text of each word in them."""
    lower = [t.lower() for t in texts]
    units = np.frombuffer("\n".join(lower).encode("utf-32-le", "replace"), np.uint32)
    starts, ends = spans(_is_letter()[units])
    long = ends - starts > _LONGEST_WORD
    if long.any():
        parts = [np.arange(s, e, _LONGEST_WORD) for s, e in zip(starts[long], ends[long])]
        starts = np.sort(np.concatenate([starts[~long], *parts]))
        ends = np.minimum(starts + _LONGEST_WORD, ends[np.searchsorted(ends, starts, "right")])
    first = np.cumsum([0] + [len(t) + 1 for t in lower])
    return units, starts, ends - starts, np.searchsorted(first, starts, "right") - 1


class Pieces:
    """Finds the rows of pieces by hash, in a few tables without collisions."""

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces), default=1)
        keys = np.array([_extend(np.zeros(1, np.uint64), p)[0] for p in pieces], np.uint64)
        rows, self.tables = np.arange(len(pieces), dtype=np.int32), []
        while len(keys):
            slots = self._slots(keys, len(self.tables))
            _, first = np.unique(slots, return_index=True)
            table = (np.zeros(1 << 18, np.uint64), np.zeros(1 << 18, np.int32),
                     np.bincount(slots, minlength=1 << 18) > 1)  # whether others wanted the place
            table[0][slots[first]], table[1][slots[first]] = keys[first], rows[first]
            self.tables.append(table)
            keys, rows = np.delete(keys, first), np.delete(rows, first)

    @staticmethod
    def _slots(keys: np.ndarray, table: int) -> np.ndarray:
        return keys >> np.uint64(46 - 9 * table) & np.uint64((1 << 18) - 1)

    def rows(self, keys: np.ndarray, missing: int) -> np.ndarray:
        flat = keys.ravel()
        out, at = np.full(len(flat), missing, np.int32), slice(None)
        for k, (known, rows, more) in enumerate(self.tables):
            slots = self._slots(flat, k)
            out[at] = np.where(known[slots] == flat, rows[slots], out[at])
            left = np.flatnonzero(more[slots] & (known[slots] != flat))
            at, flat = left if k == 0 else at[left], flat[left]
        return out.reshape(keys.shape)


def _extend(keys: np.ndarray, units: str | np.ndarray) -> np.ndarray:
    """Hashes of strings that are longer by one code point, or by each of a text in turn."""
    if isinstance(units, str):
        for unit in units:
            keys = _extend(keys, np.array([ord(unit)], np.uint64))
        return keys
    return mix(keys + units + np.uint64(1))


def read_vocabulary(model_file: str) -> list[str]:
    """The lower-cased pieces of letters in a SentencePiece model's vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return sorted(p for p in pieces if p == _START or p.removeprefix(_START).isalpha())


@dataclass
class LanguageModel:
    """Piece probabilities: a row for each piece, then one for any other letter, then zeros."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray
    #: hashes and scores of words met before, in order
    seen: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def cuts(self, words: np.ndarray) -> np.ndarray:
        """Piece rows [word, end, length - 1] for words of one length, as code points."""
        words = np.pad(words.astype(np.uint64), ((0, 0), (1, 0)), constant_values=ord(_START))
        count, length = words.shape
        out = np.full((count, length, min(length, self.pieces.longest)), self.pieces.size + 1, np.int32)
        keys = np.zeros_like(words)
        for size in range(1, min(length, self.pieces.longest) + 1):
            keys = _extend(keys[:, :length - size + 1], words[:, size - 1:])
            out[:, size - 1:, size - 1] = self.pieces.rows(keys, self.pieces.size + (size > 1))
        return out

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """Summed probability of every beginning of each word: [letters, word, language]."""
        count, length, _ = rows.shape
        total = np.zeros((length + 1, count, len(self.languages)))
        total[0] = 1
        for end in range(1, length + 1):
            for size in range(1, min(end, self.pieces.longest) + 1):
                total[end] += total[end - size] * self.probabilities[rows[:, end - 1, size - 1]]
        return total

    def backward(self, rows: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Of each cut the piece row, where it begins, and its probability with all that follows."""
        length = rows.shape[1]
        after = np.zeros((length + 1, *last.shape))
        after[length] = last
        for end in range(length, 0, -1):
            for size in range(1, min(end, self.pieces.longest) + 1):
                piece = rows[:, end - 1, size - 1]
                step = self.probabilities[piece] * after[end]
                after[end - size] += step
                yield piece, end - size, step

    def _remember(self, keys: np.ndarray, scores: np.ndarray) -> None:
        if len(self.seen) + len(keys) > _REMEMBERED:
            self.seen, self.scores = keys, scores
        else:
            keys = np.append(self.seen, keys)
            order = np.argsort(keys)
            self.seen = keys[order]
            self.scores = np.append(self.scores.reshape(-1, scores.shape[1]), scores, 0)[order]

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        units, starts, lengths, text = _words(texts)
        keys = hash_spans(units, starts, starts + lengths)
        keys, first, word = np.unique(keys, return_index=True, return_inverse=True)
        known = np.zeros((len(first), len(self.languages)))
        seen = np.isin(keys, self.seen, assume_unique=True)
        if seen.any():
            known[seen] = self.scores[np.searchsorted(self.seen, keys[seen])]
        first = first[new := np.flatnonzero(~seen)]
        for length in np.unique(lengths[first]):
            here = np.flatnonzero(lengths[first] == length)
            for some in np.array_split(here, len(here) // 20_000 + 1):
                letters = units[starts[first[some], None] + np.arange(length)]
                known[new[some]] = np.log(self.forward(self.cuts(letters))[-1])
        self._remember(keys[new], known[new])
        return np.stack([np.bincount(text, known[word, k], len(texts))
                         for k in range(len(self.languages))], axis=1), np.bincount(text, minlength=len(texts))


def fit(texts: pd.DataFrame, vocabulary: list[str], rounds: int = 2) -> LanguageModel:
    """Estimate the piece probabilities from rows (text, lang) by expectation maximisation."""
    languages = sorted(texts["lang"].unique())
    lang = texts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    model = LanguageModel(languages, Pieces(vocabulary),
                          np.full((len(vocabulary) + 2, len(languages)), 1 / len(vocabulary)))
    model.probabilities[-1] = 0
    words: dict[tuple[str, int], int] = {}
    for text, own in zip(texts["text"], lang):
        units, starts, lengths, _ = _words([text])
        lower = text.lower()
        for s, n in zip(starts.tolist(), lengths.tolist()):
            key = lower[s:s + n], own
            words[key] = words.get(key, 0) + 1
    by_length: dict[int, list[tuple[str, int, int]]] = {}
    for (word, own), n in words.items():
        by_length.setdefault(len(word), []).append((word, own, n))
    groups = []
    for length, found in by_length.items():
        letters = np.frombuffer("".join(w for w, _, _ in found).encode("utf-32-le"), np.uint32)
        weight = np.zeros((len(found), len(languages)))
        weight[np.arange(len(found)), [own for _, own, _ in found]] = [n for _, _, n in found]
        groups.append((model.cuts(letters.reshape(-1, length)), weight))
    for _ in range(rounds):
        expected = np.zeros_like(model.probabilities)
        for rows, weight in groups:
            before = model.forward(rows)
            for piece, start, step in model.backward(rows, weight / before[-1]):
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(piece, before[start, :, k] * step[:, k],
                                                  len(expected))
        model.probabilities = np.maximum(expected / np.maximum(expected.sum(axis=0), 1), _FLOOR)
        model.probabilities[-1] = 0
    return model


def train(labelled: DataFrame, vocabulary: list[str], sample_rows: int = 300,
          text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit a model on up to ``sample_rows`` different whole texts of each language in ``labelled``.

    Those with the smallest hashes are taken, so the sample is the same at every run, and copies
    of a text count once.  Rows without a text or a language teach nothing; without any other row
    there is no model (None).
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")) \
        .where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return None
    # Hashes are spread evenly: below this limit lie enough of them but for one case in millions.
    enough = sample_rows + 5 * int(sample_rows ** 0.5) + 10
    limits = F.create_map(*[F.lit(x) for k, n in sizes.items()
                            for x in (k, min((1 << 64) * enough // n, (1 << 64) - 1) - (1 << 63))])
    sample = rows.where(F.col("hash") <= limits[F.col("lang")]).groupBy("lang", "hash") \
        .agg(F.min("text").alias("text")).toPandas()
    return fit(sample.sort_values(["lang", "hash"]).groupby("lang").head(sample_rows), vocabulary)


def _batches(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and whole lower-cased texts, or parts of very long ones, of about _PART characters together."""
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        start, text = 0, text and text.lower()  # some letters become two
        while text and start < len(text):
            end = start + _PART
            end = (text.rfind(" ", start, end) + 1 or end) if end < len(text) else len(text)
            rows.append(row)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= _PART:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


@F.pandas_udf(T.BooleanType())
def has_letter(texts: pd.Series) -> pd.Series:
    """Whether a text has a letter, and so a language."""
    return pd.Series([any(map(str.isalpha, text or "")) for text in texts], texts.index, bool)


def identify_udf(docs: DataFrame, model: LanguageModel | None):
    """A function of a text column that gives struct<lang string, score double>.

    ``score`` is the probability of the language given the text, all being equally likely before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary

    @F.pandas_udf("lang string, score double")
    def identify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in series:
            total = np.zeros((len(texts), len(model.languages) if model else 1))
            words = np.zeros(len(texts), int)
            for rows, parts in _batches(texts) if model else ():
                score, count = model.score(parts)
                np.add.at(total, rows, score)
                np.add.at(words, rows, count)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array(model.languages if model else [UNKNOWN], object)[best]
            yield pd.DataFrame({"lang": np.where(words > 0, names, UNKNOWN),
                                "score": np.where(words > 0, share, 0.0)})

    return identify
