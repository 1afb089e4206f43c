"""Compare a Spark result with the same question asked of DuckDB.

The tables of a folder are registered as DuckDB views under their names;
both results are normalised (money and doubles rounded, instants in UTC,
nested values as tuples, JSON object text as its parsed value) and compared
as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _json_value(v):
    """A parsed JSON value made hashable: objects as sorted pairs, numbers
    by value (5 equals 5.0)."""
    if isinstance(v, dict):
        return ("{}", tuple(sorted((k, _json_value(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("[]", tuple(_json_value(x) for x in v))
    if isinstance(v, float) and v == int(v):
        return int(v)
    return v


def norm(v, places: int = 6):
    if isinstance(v, str) and v.startswith("{"):
        try:
            return _json_value(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, Row):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def assert_same(df: DataFrame, root: str, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = Counter(spark_rows(df))
    want = Counter(norm(tuple(r)) for r in duck(root, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
