"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from locusforge.sources.tables import TABLE_NAMES


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples, floats to six significant digits."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the two row multisets agree; else a short description."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only spark: {only_a}; only sql: {only_b}")
