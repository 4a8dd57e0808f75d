"""Order-insensitive comparison of a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("accounts", "profile_changes", "activity")


def _norm(value, digits: int):
    if isinstance(value, Row):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck_rows(query: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')")
    rel = con.sql(query)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df: DataFrame, query: str, base_dir: str, digits: int = 6) -> int:
    """Assert the DataFrame holds the same rows (any order) and column names as the SQL."""
    columns, expected = duck_rows(query, base_dir)
    assert df.columns == columns, (df.columns, columns)
    got = sorted((_norm(r, digits) for r in df.collect()), key=repr)
    want = sorted((_norm(r, digits) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
