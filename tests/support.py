"""Helpers shared by the tests: bag comparison of Spark results with DuckDB
SQL or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["purchases", "order_details", "fx_responses", "currency_conversion", "delivery_reports", "delivery_dwh"]


def duckdb_rows(root: str, sql: str, tables=RAW_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(actual_rows, expected_rows, columns=None, rel=1e-9):
    a = normalise(actual_rows)
    e = normalise(expected_rows)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            name = columns[i] if columns else i
            assert _close(x, y, rel=rel), f"column {name}: {x!r} != {y!r}\n actual {ra}\n expected {re_}"


def assert_matches_sql(df, root: str, sql: str, rel=1e-9):
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert_same_bag(actual, expected, df.columns, rel=rel)
