"""Streaming jobs over made-up landing files: repeats across files, late messages, restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from creditlake.plans.storage import read_if_present, run_folder
from creditlake.sources.feeds import TRANSACTION_FEED_SCHEMA
from creditlake.streaming import transactions as st

# Made-up transaction messages, landed as three files in arrival order.
FILES = [
    [
        (1, "4000000000000001", 10, 101, "Gas", 10.00, 2023, 1, 1, dt.datetime(2023, 1, 1, 9)),
        (2, "4000000000000002", 11, 102, "Gas", 5.25, 2023, 1, 1, dt.datetime(2023, 1, 2, 9)),
        (2, "4000000000000002", 11, 102, "Gas", 5.25, 2023, 1, 1, dt.datetime(2023, 1, 2, 9)),
    ],
    [
        (3, "4000000000000001", 10, 101, "Gas", None, 2023, 1, 2, dt.datetime(2023, 1, 4, 23, 59)),
        (4, "4000000000000001", 10, 101, "Gas", 7.00, 2023, 1, 1, dt.datetime(2023, 1, 5, 0, 0)),
        (5, "4000000000000003", 12, None, "Travel", 99.99, 2023, 2, 30, dt.datetime(2023, 1, 6)),
    ],
    [
        (1, "4000000000000001", 10, 101, "Gas", 10.00, 2023, 1, 1, dt.datetime(2023, 1, 1, 9)),
        (6, "4000000000000002", 11, 102, "Dining", 20.00, 2023, 1, 20, dt.datetime(2023, 1, 20, 8)),
    ],
]


def _land(spark, landing, files):
    for rows in files:
        spark.createDataFrame(rows, TRANSACTION_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, name, run, read):
    """Land, ingest and run in two steps, so that each query restarts from its checkpoint."""
    base = run_folder(spark, name)
    landing, ingested, out = f"{base}/landing", f"{base}/ingested", f"{base}/out"
    for files in (FILES[:1], FILES[1:]):
        _land(spark, landing, files)
        st.run_transaction_ingest(spark, landing, ingested, f"{base}/ck-ingest", 1)
        if run:
            run(spark, ingested, out, f"{base}/ck")
    return read(spark, out if run else ingested)


def test_ingest_keeps_each_transaction_once(spark):
    got = _run(spark, "st_ingest", None, st.read_ingested)
    assert sorted(r.transaction_id for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_an_unreadable_state_folder_is_an_error(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none", "n int") is None
    (tmp_path / "part-0.parquet").write_text("no Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path), "n int").collect()


def test_branch_totals_count_repeats_once(spark):
    got = {r.branch_code: (r.transaction_count, r.transaction_total)
           for r in _run(spark, "st_branch", st.run_branch_totals, st.read_branch_totals).collect()}
    assert got == {101: (3, Decimal("17.00")), 102: (2, Decimal("25.25"))}


def test_daily_totals_drop_messages_after_the_grace_period(spark):
    got = {(r.transaction_date, r.transaction_type): (r.transaction_count, r.transaction_total)
           for r in _run(spark, "st_daily", st.run_daily_type_totals, st.read_daily_type_totals).collect()}
    # Message 4 arrives exactly at its day's close and is dropped. January 20 stays
    # open: nothing has yet arrived after its close (January 24), so it may still change.
    assert got == {
        (dt.date(2023, 1, 1), "Gas"): (2, Decimal("15.25")),
        (dt.date(2023, 1, 2), "Gas"): (1, Decimal("0.00")),
    }


def test_ended_feed_includes_open_days(spark):
    """The same feed once nothing more can arrive: January 20 counts too."""
    got = {(r.transaction_date, r.transaction_type): (r.transaction_count, r.transaction_total)
           for r in _run(spark, "st_final", st.run_daily_type_totals, st.read_final_daily_type_totals).collect()}
    assert got == {
        (dt.date(2023, 1, 1), "Gas"): (2, Decimal("15.25")),
        (dt.date(2023, 1, 2), "Gas"): (1, Decimal("0.00")),
        (dt.date(2023, 1, 20), "Dining"): (1, Decimal("20.00")),
    }


def test_state_stores_count_no_keys_unless_asked(spark):
    before = spark.conf.get(st.COUNT_KEYS_CONF, None)
    try:
        for chosen, expected in ((None, "false"), ("true", "true")):
            spark.conf.unset(st.COUNT_KEYS_CONF)
            if chosen:
                spark.conf.set(st.COUNT_KEYS_CONF, chosen)
            st._prefer_rocksdb(spark)
            assert spark.conf.get(st.COUNT_KEYS_CONF) == expected
    finally:
        spark.conf.unset(st.COUNT_KEYS_CONF)
        if before is not None:
            spark.conf.set(st.COUNT_KEYS_CONF, before)


def test_current_totals_are_read_without_sorting_the_change_log(spark):
    folder = run_folder(spark, "st_log")
    for batch, rows in enumerate([[(101, 1, Decimal("5.00")), (102, 1, Decimal("9.00"))], [(101, 3, Decimal("2.00"))]]):
        changes = spark.createDataFrame(rows, "branch_code long, transaction_count long, transaction_total decimal(28,2)")
        changes.write.parquet(f"{folder}/batch_id={batch}")
    totals = st.read_branch_totals(spark, folder)
    assert {tuple(r) for r in totals.collect()} == {(101, 3, Decimal("2.00")), (102, 1, Decimal("9.00"))}
    assert "SortAggregate" not in totals._jdf.queryExecution().toString()


def test_daily_totals_keep_no_copy_of_a_batch(spark, monkeypatch):
    """The totals and the arrival clock come from one pass over the messages."""
    batch = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1), "Gas", Decimal("5.00"), dt.datetime(2023, 1, 1, 9)), (2, dt.date(2023, 1, 1), "Gas", Decimal("7.00"), dt.datetime(2023, 1, 9))],
        "transaction_id long, transaction_date date, transaction_type string, transaction_value decimal(18,2), received_at timestamp",
    )
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("the batch was stored"))
    folder = run_folder(spark, "st_one_pass")
    st._day_closer(folder)(batch, 0)
    assert [tuple(r) for r in st.read_daily_type_totals(spark, folder).collect()] == [(dt.date(2023, 1, 1), "Gas", 1, Decimal("5.00"))]
