"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_order_lines", "warehouse_lines", "feed_rows", "customer_profiles", "dashboard_views")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(values, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=_key)


def assert_same(df, con, sql, digits=9):
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = rows(result.fetchall(), digits)
    got = rows(df.collect(), digits)
    assert df.columns == expected_cols
    assert len(got) == len(expected)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"rows differ; only in DuckDB: {missing}; only in Spark: {extra}")
