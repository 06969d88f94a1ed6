"""Comparing Spark results with cross-check SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_VIEWS = ("sellers", "order_headers", "order_items", "order_reviews",
             "scorecard_exports", "scorecard_summary")


def duck_rows(sql: str, root: str, views=RAW_VIEWS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in views:
        path = os.path.join(root, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    """Multiset equality with a float tolerance; reports the first mismatch."""
    left_n = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    right_n = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    assert len(left_n) == len(right_n), f"row counts differ: {len(left_n)} vs {len(right_n)}"
    for a, b in zip(left_n, right_n):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, sql: str, root: str, rel: float = 1e-9):
    cols, expected = duck_rows(sql, root)
    got_cols, got = spark_rows(df)
    assert got_cols == cols or len(got_cols) == len(cols), (got_cols, cols)
    assert_same_rows(got, expected, rel=rel)
