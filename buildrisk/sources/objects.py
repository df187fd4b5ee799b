"""Object exports: rows packed as JSON object text, and flattened back to columns.

``pack_rows`` turns each row into one JSON object (nulls kept as JSON null)
with a 1-based record number in (tenant, project_id, text) order.  Record
numbers come from distributed cumulative counts over the range-sorted rows,
so no single task numbers the whole table.

``flatten_objects`` reverses an export: one text column per key found in any
object, in first-seen order (record, then position in the object).  Each
payload is parsed once per Arrow batch in Python, which is the only way to
tell a JSON boolean from the string "true" and to keep nested values as
compact JSON; the key union and the column projection are Spark aggregations.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

from buildrisk.functions import stats as S


class NotAnObjectError(ValueError):
    """A payload of an object export is not a JSON object."""


def pack_rows(df: DataFrame, order: Sequence[str], json_col: str = "all_columns_json",
              id_col: str = "record_id") -> DataFrame:
    """One row per input row: (record id, JSON object of all columns)."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})
    rows = df.select(*[F.col(c) for c in order], text.alias(json_col))
    keys = [*order, json_col]
    vc = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")) \
        .withColumn("_o", F.struct(*[F.col(k) for k in keys]))
    cum = S.ordered_cumulative(vc, [], "_o", "cnt")
    out = cum.select(json_col, "cum_before", F.explode(F.sequence(F.lit(1), F.col("cnt")))
                     .alias("_i"))
    return out.select((F.col("cum_before") + F.col("_i")).cast("long").alias(id_col), json_col)


class _Obj(list):
    """Key-value pairs of a parsed JSON object, in text order."""


class _Num(str):
    """A JSON number, kept as its text."""


def _loads(text: str):
    return json.loads(text, object_pairs_hook=_Obj, parse_int=_Num, parse_float=_Num,
                      parse_constant=_Num)


def _compact(v) -> str:
    if isinstance(v, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x)
                              for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, _Num):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def _text(v) -> str:
    """Strings as they are, numbers as their JSON text, booleans 1/0, nested values as
    compact JSON, null as ''."""
    if v is None:
        return ""
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, str):
        return v
    return _compact(v)


_PARSED = T.StructType([T.StructField("keys", T.ArrayType(T.StringType())),
                        T.StructField("values", T.MapType(T.StringType(), T.StringType()))])


@pandas_udf(_PARSED)
def parse_object(payload: pd.Series) -> pd.DataFrame:
    """Keys in order and text values of each JSON object; a non-object fails the job."""
    keys, values = [], []
    for p in payload:
        obj = _loads(p) if p is not None else None
        if not isinstance(obj, _Obj):
            raise NotAnObjectError(f"payload is not a JSON object: {str(p)[:80]!r}")
        seen: dict[str, str] = {}
        order = []
        for k, v in obj:
            if k not in seen:
                order.append(k)
            seen[k] = _text(v)
        keys.append(order)
        values.append(seen)
    return pd.DataFrame({"keys": keys, "values": values})


def flatten_objects(df: DataFrame, id_col: str = "record_id",
                    json_col: str = "all_columns_json") -> DataFrame:
    """Record id, then one string column per key of any object in first-seen order;
    missing keys and JSON nulls become ''."""
    parsed = df.select(id_col, parse_object(F.col(json_col)).alias("_p"))
    first = parsed.select(id_col, F.posexplode("_p.keys").alias("_pos", "key")) \
        .groupBy("key").agg(F.min(F.struct(id_col, "_pos")).alias("_first"))
    # One row per distinct key: a schema-sized list.
    keys = [r.key for r in first.orderBy("_first").select("key").collect()]
    cols = [F.coalesce(F.element_at("_p.values", F.lit(k)), F.lit("")).alias(k) for k in keys]
    return parsed.select(id_col, *cols)
