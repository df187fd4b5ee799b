"""Reusable column expressions.

All helpers return ``Column`` objects so that they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days between the dates of two timestamps (end - start)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def fractional_days(end: str | Column, start: str | Column) -> Column:
    """Exact elapsed days between two timestamps of the same type, as double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / MICROS_PER_DAY


def add_fractional_days(ts: str | Column, days: str | Column) -> Column:
    """``ts`` plus a fractional number of days (microsecond resolution)."""
    micros = F.round(col(days) * MICROS_PER_DAY).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col(ts))


def finite(c: str | Column) -> Column:
    """Double value with NaN and +-infinity turned into NULL."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL and NaN stay NULL (``greatest`` would turn NULL into lo)."""
    x = finite(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def risk_class(pct: str | Column) -> Column:
    """Three-class label of a percent: 0 if <= 0, 1 if <= 25, else 2; NULL stays NULL."""
    p = col(pct)
    return (F.when(p.isNull(), F.lit(None).cast("int"))
            .when(p <= 0, F.lit(0)).when(p <= 25, F.lit(1)).otherwise(F.lit(2)))


def band(c: str | Column, bounds: Sequence[float], names: Sequence[str], rest: str,
         inclusive: bool = True, null_name: str | None = None) -> Column:
    """Label a value by the first bound it does not exceed.

    With ``inclusive`` a value v falls in band i when v <= bounds[i] (else
    v < bounds[i]); values above every bound get ``rest``.  NULL gives
    ``null_name`` (NULL by default).
    """
    x = col(c)
    expr = F.when(x.isNull(), F.lit(null_name))
    for b, n in zip(bounds, names):
        expr = expr.when(x <= b if inclusive else x < b, F.lit(n))
    return expr.otherwise(F.lit(rest))


def le_band(c: str | Column, bounds: Sequence[float], rest: str | None = None,
            fmt=lambda b: f"le_{b:g}") -> Column:
    """Bands named ``le_<bound>`` for v <= bound, else ``gt_<last>``."""
    names = [fmt(b) for b in bounds]
    return band(c, bounds, names, rest if rest is not None else f"gt_{bounds[-1]:g}")


def normalize_key(c: str | Column) -> Column:
    """Canonical text of a client-sent ID.

    NULL becomes '', surrounding white space (spaces, tabs, newlines) is
    removed, and a value that fully matches ``-?digits.0`` loses the ``.0``.
    Case is kept.
    """
    trimmed = F.regexp_replace(F.coalesce(col(c), F.lit("")), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"^(-?[0-9]+)\.0$", "$1")


def word_tokens(text: str | Column) -> Column:
    """Lower-cased tokens split on every character outside a-z, length >= 3."""
    parts = F.split(F.lower(F.coalesce(col(text), F.lit(""))), "[^a-z]+")
    return F.filter(parts, lambda t: F.length(t) >= 3)


def hex_fraction(hex_text: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of a hash as a fraction of 16**digits."""
    as_number = F.conv(F.substring(hex_text, 1, digits), 16, 10).cast("double")
    return as_number / float(16 ** digits)


def sha256_fraction(text: Column, digits: int = 16) -> Column:
    return hex_fraction(F.sha2(text, 256), digits)


def slug(c: str | Column) -> Column:
    """Lower-case; every run of characters other than a-z, 0-9 becomes '_'; ends trimmed."""
    s = F.regexp_replace(F.lower(col(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")
