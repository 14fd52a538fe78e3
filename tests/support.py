"""Helpers shared by the tests: the test-table folder, DuckDB views and result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

FEEDS = ["branch_feed", "customer_feed", "card_transactions", "loan_responses", "account_edits"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(df, con, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL result: same column names and the same rows."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = df.collect()
    exp = rel.fetchall()
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in exp]
    g, e = rows(got), rows(exp)
    assert g == e, f"only in Spark: {list((g - e).elements())[:3]}; only in SQL: {list((e - g).elements())[:3]}"
