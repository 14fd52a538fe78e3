"""Stored tables: replacement through snapshots, failures leave the old contents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.operators.cleaning import clean_customers
from creditlake.plans.accounts import persist_update
from creditlake.plans.file_table import ConcurrentChange, create_table, current_version, rewrite_files
from creditlake.plans.storage import ensure_namespace, read_table, replace_table, run_folder
from creditlake.plans.warehouse import load_card_warehouse
from creditlake.sources.feeds import customer_feed


def test_failed_write_keeps_previous_snapshot(spark):
    root = run_folder(spark, "storage_test")
    ensure_namespace(spark, "storage_test", f"{root}/storage_test.db")
    replace_table(spark.range(5), "storage_test.numbers", root)
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(broken, "storage_test.numbers", root)
    assert sorted(r.id for r in read_table(spark, "storage_test.numbers").collect()) == [0, 1, 2, 3, 4]


def test_a_replaced_table_has_the_new_columns(spark):
    root = run_folder(spark, "storage_columns_test")
    ensure_namespace(spark, "storage_columns_test", f"{root}/storage_columns_test.db")
    replace_table(spark.range(3), "storage_columns_test.numbers", root)
    replace_table(spark.range(2).withColumn("extra", F.lit("x")), "storage_columns_test.numbers", root)
    assert sorted(read_table(spark, "storage_columns_test.numbers").collect()) == [(0, "x"), (1, "x")]


@pytest.fixture
def customers(spark, tables):
    """Stored customers in several files, ordered by state so that few files hold one state."""
    folder = run_folder(spark, "persist_test")
    create_table(clean_customers(customer_feed(spark, tables["sf0.001"])).repartitionByRange(6, "cust_state"), folder)
    return folder


def test_persisted_update_is_durable_and_checked(spark, customers):
    before = current_version(spark, customers)
    rows_before = before.read(spark).collect()
    with pytest.raises(ValueError):
        persist_update(spark, customers, "nickname", "x", "cust_city", "y")
    assert current_version(spark, customers) == before
    # Made-up replacement text with quotes and accents.
    after = persist_update(spark, customers, "cust_state", "NY", "cust_city", 'Saint "Zoë" O\'Day')
    rows = current_version(spark, customers).read(spark).collect()
    assert len(rows) == len(rows_before) == after.count()
    changed = [r for r in rows if r.cust_state == "NY"]
    assert changed and all(r.cust_city == 'Saint "Zoë" O\'Day' for r in changed)
    unchanged_before = sorted((r.ssn, str(r.last_updated), r.cust_city) for r in rows_before if r.cust_state != "NY")
    unchanged_after = sorted((r.ssn, str(r.last_updated), r.cust_city) for r in rows if r.cust_state != "NY")
    assert unchanged_before == unchanged_after


def test_update_rewrites_only_files_with_a_match(spark, customers):
    before = current_version(spark, customers)
    with_match = set(before.files_of(before.read(spark).where("cust_state = 'NY'")))
    persist_update(spark, customers, "CUST_STATE", "NY", "cust_city", "Albany")
    after = current_version(spark, customers)
    assert 0 < len(with_match) < len(before.files)
    assert set(before.files) - set(after.files) == with_match
    persist_update(spark, customers, "cust_state", "no such state", "cust_city", "Albany")
    assert current_version(spark, customers) == after


def test_failed_update_leaves_the_table(spark, customers):
    before = current_version(spark, customers)
    with pytest.raises(Exception, match="boom"):
        rewrite_files(spark, customers, lambda rows: rows, lambda rows: rows.withColumn("ssn", F.raise_error(F.lit("boom")).cast("long")))
    assert current_version(spark, customers) == before


def test_concurrent_updates_are_both_kept(spark, customers):
    """Another update is committed while the first one is being written; the first is then repeated."""
    others = ["Troy"]

    def change(rows):
        if others:
            persist_update(spark, customers, "cust_state", "NY", "cust_city", others.pop())
        return rows.withColumn("last_name", F.lit("Doe"))

    rewrite_files(spark, customers, lambda rows: rows.where("cust_state = 'NY'"), change)
    rows = current_version(spark, customers).read(spark).where("cust_state = 'NY'").select("cust_city", "last_name").distinct()
    assert [tuple(row) for row in rows.collect()] == [("Troy", "Doe")]


def test_second_writer_of_a_version_fails_without_repeats(spark, customers):
    def change(rows):
        persist_update(spark, customers, "cust_state", "NY", "cust_city", "Troy")
        return rows

    with pytest.raises(ConcurrentChange):
        rewrite_files(spark, customers, lambda rows: rows, change, attempts=1)
    assert current_version(spark, customers).number == 2


def test_warehouse_load_is_repeatable(spark, tables):
    root = run_folder(spark, "warehouse_test")
    first = {r.table_name: r.row_count for r in load_card_warehouse(spark, tables["sf0.001"], "wh_test", root).collect()}
    second = {r.table_name: r.row_count for r in load_card_warehouse(spark, tables["sf0.001"], "wh_test", root).collect()}
    assert first == second and set(first) == {"branches", "customers", "transactions"}
    assert [r.namespace for r in spark.sql("SHOW NAMESPACES LIKE 'wh_test'").collect()] == ["wh_test"]
