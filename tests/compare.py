"""Comparison of Spark results with DuckDB results of the shipped reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from proofbox.sources.schemas import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLE_NAMES, "shop_lists", "spending", "status_events", "inbox"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def assert_same(df, con, sql, tol=1e-9, key=None):
    cols, left = rows_of_spark(df)
    right = rows_of_duck(con, sql, cols)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    sort_key = (lambda r: tuple((x is None, str(x)) for x in r))
    left.sort(key=sort_key)
    right.sort(key=sort_key)
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"\nspark: {a}\nduck:  {b}"
    return len(left)
