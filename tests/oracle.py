"""Compare a Spark result with DuckDB over the same staged extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from trialspark.tables import STAGED_TABLES, SUPPLEMENTS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in STAGED_TABLES + SUPPLEMENTS:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets; return the row count."""
    con = duckdb_over(folder)
    expected = con.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return sum(want.values())
