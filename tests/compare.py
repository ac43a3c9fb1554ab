"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("kna1", "mara", "lfa1", "vbak", "vbap", "ekko", "ekpo", "mseg", "resb", "tcurr")


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    """Exact, comparable form of a value; floats stay floats for tolerant comparison."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def normalize(rows, digits: int = 6) -> Counter:
    """Rows as a multiset; floats rounded to ``digits`` places (for tests that expect exact values)."""
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in (_norm(x) for x in r))
                   for r in rows)


def _close(a: float, b: float, rel: float) -> bool:
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, rel: float = 1e-9, limit: int = 5) -> str:
    """Empty when both results hold the same rows; floats match within a relative tolerance."""
    groups: dict = {}
    for side, rows in ((0, spark_result), (1, duck_result)):
        for r in rows:
            exact, floats = _split(tuple(_norm(v) for v in r))
            groups.setdefault(exact, ([], []))[side].append(floats)
    only_a, only_b = [], []
    for exact, (a, b) in groups.items():
        a.sort(), b.sort()
        if len(a) != len(b) or not all(_close(x, y, rel) for fa, fb in zip(a, b) for x, y in zip(fa, fb)):
            only_a.append((exact, a[:2])), only_b.append((exact, b[:2]))
    if not only_a:
        return ""
    return (f"spark rows {len(spark_result)}, duckdb rows {len(duck_result)}\n"
            f"only in spark: {only_a[:limit]}\nonly in duckdb: {only_b[:limit]}")
