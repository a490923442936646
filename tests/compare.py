"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("listing_extracts", "lga_codes", "lga_suburbs", "census_g01", "census_g02")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6,
                     ordered: bool = False) -> int:
    """Assert that the Spark DataFrame and the SQL give the same rows; return the row count."""
    cols = spark_df.columns
    got_records = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want_records = rel.fetchall()
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got_records] == \
               [tuple(_norm(v, digits) for v in r) for r in want_records]
    got, want = rows_of(got_records, digits), rows_of(want_records, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
    return sum(got.values())
