"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math
from datetime import date, datetime

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_con, sql: str, rel: float = 1e-9, abs_: float = 1e-9,
                columns: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets (floats within tolerance)."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    res = duck_con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q")
    want = rows_of(res.fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"{g} != {w}"
