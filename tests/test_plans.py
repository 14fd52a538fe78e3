"""Physical plans: filters reach the scan, the branch side is broadcast, no Python in reports."""

from __future__ import annotations

import pytest

from creditlake.operators.repair import repair_transactions
from creditlake.plans import reports
from creditlake.plans.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_month_filters_are_pushed_to_the_scan(spark, tables):
    text = plan(reports.monthly_bill(spark, tables["sf0.01"], card="4360123378828276", year=2022, month=3))
    assert "PushedFilters: [IsNotNull(CREDIT_CARD_NO), IsNotNull(YEAR), IsNotNull(MONTH), EqualTo(CREDIT_CARD_NO" in text


def test_only_needed_columns_are_read(spark, tables):
    text = plan(reports.totals_for_type(spark, tables["sf0.01"]))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "CUST_SSN" not in scan and "RECEIVED_AT" not in scan and "TRANSACTION_VALUE" in scan


def test_branch_side_is_broadcast(spark, tables):
    df = reports.branch_totals_by_state(spark, tables["sf0.01"])
    df.collect()
    assert "BroadcastHashJoin" in plan(df) or "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.orphan_transactions, reports.card_customer_mismatch, reports.data_quality_report])
def test_messages_are_not_shuffled_by_customer_to_check_them(spark, tables, job):
    shuffles = [line for line in plan(job(spark, tables["sf0.01"])).splitlines() if "hashpartitioning(cust_ssn" in line]
    assert not shuffles


def test_sums_by_type_use_hash_aggregates_and_few_columns(spark, tables):
    assert "SortAggregate" not in plan(reports.transaction_counts_by_type(spark, tables["sf0.01"]))
    scan = [line for line in plan(reports.customer_counts_by_state(spark, tables["sf0.01"])).splitlines() if "FileScan" in line][0]
    assert "CUST_STATE" in scan and "FIRST_NAME" not in scan and "CREDIT_CARD_NO" not in scan


@pytest.mark.parametrize("job", [reports.spend_by_customer, reports.branch_scorecard, reports.state_type_spend,
                                 reports.monthly_spend_report, reports.data_quality_report])
def test_reports_stay_in_the_jvm(spark, tables, job):
    text = plan(job(spark, tables["sf0.01"]))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_repair_reads_the_feed_once(spark, tables):
    """The transactions are stored once each before the branches of the plan part, so none of these reads the feed."""
    f = Feeds(spark, tables["sf0.001"])
    files = repair_transactions(f.transactions, f.customers, f.branches).inputFiles()
    assert any("customer_feed" in name for name in files) and not any("card_transactions" in name for name in files)
