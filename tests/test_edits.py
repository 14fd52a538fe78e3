"""The edit log against a plain sequential application, one edit after another."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from support import norm
from creditlake.operators.cleaning import CUSTOMER_COLUMNS
from creditlake.operators.customers import merge_customer_versions
from creditlake.operators.edits import CUSTOMER_FEED_FIELDS, apply_account_edits, invalid_account_edits
from creditlake.sources.feeds import ACCOUNT_EDIT_SCHEMA, account_edits, customer_feed


def _text(row, col):
    v = row[col.lower()]
    if v is None:
        return None
    if col == "SSN":
        return str(v)
    if col == "LAST_UPDATED":
        return v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
    return v


def sequential(customers, edits):
    """Apply edits in order to every matching row, in plain Python."""
    rows = [dict(r) for r in customers]
    rejected = {}
    seen = set()
    for e in sorted(edits, key=lambda e: (e["requested_at"], e["edit_id"])):
        if e["edit_id"] in seen:
            continue
        seen.add(e["edit_id"])
        m, s = e["match_column"].upper(), e["set_column"].upper()
        if m not in CUSTOMER_FEED_FIELDS or s not in CUSTOMER_FEED_FIELDS:
            rejected[e["edit_id"]] = "unknown_column"
            continue
        hit = False
        for r in rows:
            if _text(r, m) is not None and _text(r, m) == e["match_value"]:
                hit = True
                value = e["new_value"]
                if s == "SSN":
                    value = int(value) if value is not None and value.strip().lstrip("-").isdigit() else None
                r[s.lower()] = value
                if s in ("STREET_NAME", "APT_NO"):
                    r["full_street_address"] = ",".join(p for p in (r["street_name"], r["apt_no"]) if p is not None)
        if not hit:
            rejected[e["edit_id"]] = "no_match"
    return rows, rejected


def _customers(spark, rows):
    schema = ", ".join(
        f"{c} {'bigint' if c == 'ssn' else 'timestamp' if c == 'last_updated' else 'string'}"
        for c in CUSTOMER_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def _row(ssn, phone, last="Doe", street="Elm St", apt=None, email=None):
    # Made-up customers for the test.
    return (ssn, "Ann", None, last, "4000000000000001", street, apt,
            ",".join(p for p in (street, apt) if p), "Town", "NY", "United States", "12345",
            phone, email, dt.datetime(2023, 1, 1))


def _edit(i, minute, m, mv, s, nv):
    return (i, dt.datetime(2024, 1, 1, 0, minute), "online", m, mv, s, nv)


def check(spark, customers_df, edits_df):
    want_rows, want_rejected = sequential(
        [r.asDict() for r in customers_df.collect()], [r.asDict() for r in edits_df.collect()]
    )
    got = apply_account_edits(customers_df, edits_df).collect()
    assert collections.Counter(tuple(norm(x) for x in r) for r in got) == collections.Counter(
        tuple(norm(r[c]) for c in CUSTOMER_COLUMNS) for r in want_rows
    )
    rejected = {r.edit_id: r.reason for r in invalid_account_edits(customers_df, edits_df).collect()}
    assert rejected == want_rejected


def test_chained_edits_follow_new_values(spark):
    customers = _customers(spark, [_row(1, "(111)-111-1111"), _row(2, "(222)-222-2222", last="Roe")])
    edits = spark.createDataFrame([
        _edit(10, 1, "SSN", "1", "CUST_PHONE", "(999)-999-9999"),
        _edit(11, 2, "CUST_PHONE", "(999)-999-9999", "LAST_NAME", "O'Hara"),
        _edit(12, 3, "LAST_NAME", "O'Hara", "STREET_NAME", "Rue de l'Été"),
        _edit(13, 0, "CUST_PHONE", "(999)-999-9999", "CUST_EMAIL", "early@example.test"),
        _edit(14, 4, "ssn", "2", "SSN", "7"),
        _edit(15, 5, "SSN", "7", "APT_NO", "12"),
        _edit(16, 6, "SSN", "2", "CUST_CITY", "Nowhere"),
        _edit(17, 7, "PHONE_NUMBER", "x", "CUST_CITY", "Nowhere"),
        _edit(18, 8, "SSN", "1", "NICKNAME", "x"),
        _edit(21, 11, "SSN", "7", "SSN", "008"),
        _edit(22, 12, "SSN", "8", "CUST_CITY", "Found"),
        _edit(23, 13, "SSN", "008", "CUST_CITY", "Lost"),
        _edit(24, 14, " SSN ", "1", "CUST_CITY", "Lost"),
        _edit(19, 9, "LAST_NAME", "Roe", "CUST_EMAIL", None),
        _edit(19, 9, "LAST_NAME", "Roe", "CUST_EMAIL", None),
        _edit(20, 10, "CUST_PHONE", "(999)-999-9999", "CUST_PHONE", "(999)-999-9999"),
    ], ACCOUNT_EDIT_SCHEMA)
    check(spark, customers, edits)


def test_edits_sharing_a_time_apply_by_id(spark):
    customers = _customers(spark, [_row(1, "(111)-111-1111")])
    edits = spark.createDataFrame([
        _edit(31, 1, "SSN", "1", "CUST_ZIP", "00001"),
        _edit(30, 1, "CUST_ZIP", "00001", "CUST_STATE", "VT"),
    ], ACCOUNT_EDIT_SCHEMA)
    check(spark, customers, edits)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_feed_edits_match_sequential(spark, tables, size):
    current = merge_customer_versions(None, customer_feed(spark, tables[size])).select(*CUSTOMER_COLUMNS)
    check(spark, current, account_edits(spark, tables[size]))
