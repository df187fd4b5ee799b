"""Secrets in text: credential patterns, and strings whose characters look random.

Beside three patterns, every run of key characters is read through a sliding window.  The
window keeps a count per character and the sum that its Shannon entropy needs, so a step costs
two updates.  What counts as random depends on the characters a string is made of.  Words,
paths, addresses and identifiers that everybody may know are on an allow-list.

Defined results: a null or empty text has no findings; repeated rows get equal results; an
empty table gives an empty result.  Places are code points, the end excluded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "[SECRET]"
KINDS = ("assign", "access", "hex", "entropy")
FINDINGS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]{12,}")
_hex = re.compile(r"[0-9a-f]{32,}")
_candidate = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Bits per character from which a window of a class is random.
_WINDOW = 20
_CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters and digits", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Strings that are no secrets: without a digit or without a letter, words joined by signs
# (paths, slugs, constants), and UUIDs.
_allowed = re.compile(r"[^0-9]+|[^A-Za-z]+|(?:[A-Za-z]*[0-9]{0,4}[+/_=-]+)*[A-Za-z]*[0-9]{0,4}"
                      r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_ADD = [0.0, 0.0] + [n * math.log2(n) for n in range(2, _WINDOW + 1)]


def random_spans(text: str, bits: float) -> Iterator[tuple[int, int]]:
    """The parts of ``text`` covered by windows with an entropy of ``bits`` or more."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for at, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _ADD[n + 1] - _ADD[n] if n < _WINDOW else 0
        if at >= _WINDOW - 1:
            if math.log2(_WINDOW) - total / _WINDOW >= bits:
                if at + 1 - _WINDOW > end:
                    if end > 0:
                        yield start, end
                    start = at + 1 - _WINDOW
                end = at + 1
            old = text[at + 1 - _WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total -= _ADD[n] - _ADD[n - 1]
    if end > 0:
        yield start, end


def find_secrets(text: str | None, allowed: re.Pattern = _allowed) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then in the order of KINDS."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _access.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _hex.finditer(text)]
    for m in _candidate.finditer(text):
        if not allowed.fullmatch(m[0]):
            bits = next(b for _, made_of, b in _CLASSES if made_of.fullmatch(m[0]))
            found += [(m.start() + s, 3, m.start() + e) for s, e in random_spans(m[0], bits)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def merged(found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The places of findings in order, those that overlap as one."""
    out: list[tuple[int, int]] = []
    for _, start, end in found:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def redact(text: str, found: list[tuple[str, int, int]]) -> str:
    """``text`` with MARK in place of each finding, or group of overlapping findings."""
    for start, end in reversed(merged(found)):
        text = text[:start] + MARK + text[end:]
    return text


@F.pandas_udf(FINDINGS)
def secrets(texts: pd.Series) -> pd.Series:
    """The findings in each text."""
    return texts.map(find_secrets, na_action=None)


@F.pandas_udf(T.StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """Each text with a mark in place of its secrets; null stays null."""
    return texts.map(lambda t: redact(t, find_secrets(t)), na_action="ignore")


def joined(found: Column) -> Column:
    """Findings as text: kind:start:end, comma-separated."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
