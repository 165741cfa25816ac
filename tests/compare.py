"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("request_log", "codes", "shops", "support_tickets")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(source: str, sql: str):
    con = duck(source)
    try:
        return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same(df, source: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(source, sql)
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).items())[:5]
    extra = list((cg - cw).items())[:5]
    assert cg == cw, f"rows {len(got)} vs oracle {len(want)}; missing {missing}; extra {extra}"


def rows_equal(a, b) -> bool:
    """Two DataFrames hold the same multiset of rows."""
    return Counter(spark_rows(a)) == Counter(spark_rows(b))
