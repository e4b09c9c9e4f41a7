"""Helpers to compare a Spark DataFrame with rows computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEW_TABLES = ("users", "usage_events", "usage_arrivals", "subscriptions", "refunds", "metric_registry", "metric_definitions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each input table registered as a view of its name."""
    con = duckdb.connect()
    for t in VIEW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> None:
    """Multiset equality of two row lists; doubles compared to 1e-9 relative."""
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=_sort_key)
        duck_rows = sorted(duck_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n duck  {b}"
