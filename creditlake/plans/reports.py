"""Report jobs: each reads the feeds from a folder and returns the report as a DataFrame.

Every function takes ``(spark, feed_dir)`` plus the report's own parameters with
defaults and returns the report as a DataFrame; the caller chooses the action
(show, write, collect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import accounts, approx, distribution, nearest, quality, segments, spending
from creditlake.plans.feeds import Feeds

DEFAULT_TYPE = "Healthcare"
DEFAULT_STATE = "NY"
DEFAULT_CARD = "4250123376751187"
DEFAULT_ZIP = "15972"
DEFAULT_YEAR, DEFAULT_MONTH = 2022, 8
DEFAULT_START, DEFAULT_END = "2022-07-01", "2022-09-30"


# Account operations ---------------------------------------------------------

def transactions_by_zip_month(spark: SparkSession, feed_dir: str, zip_code: str = DEFAULT_ZIP,
                              year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return accounts.transactions_by_zip_month(f.transactions, f.customers, zip_code, year, month)


def totals_for_type(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return accounts.totals_for_type(Feeds(spark, feed_dir).transactions, transaction_type)


def branch_totals_by_state(spark: SparkSession, feed_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return accounts.branch_totals_by_state(f.transactions, f.branches, state)


def totals_by_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return accounts.totals_by_type(Feeds(spark, feed_dir).transactions)


def state_branch_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return accounts.state_branch_totals(f.transactions, f.branches)


def account_lookup(spark: SparkSession, feed_dir: str, column: str = "cust_state", value="NY") -> DataFrame:
    return accounts.account_lookup(Feeds(spark, feed_dir).customers, column, value)


def conditional_update(spark: SparkSession, feed_dir: str, match_column: str = "cust_state",
                       match_value="NY", set_column: str = "cust_city",
                       new_value="Saint John's") -> DataFrame:
    return accounts.conditional_update(
        Feeds(spark, feed_dir).customers, match_column, match_value, set_column, new_value
    )


def monthly_bill(spark: SparkSession, feed_dir: str, card: str = DEFAULT_CARD, year: int = DEFAULT_YEAR,
                 month: int = DEFAULT_MONTH) -> DataFrame:
    return accounts.monthly_bill(Feeds(spark, feed_dir).transactions, card, year, month)


def monthly_bill_summary(spark: SparkSession, feed_dir: str, card: str = DEFAULT_CARD, year: int = DEFAULT_YEAR,
                         month: int = DEFAULT_MONTH) -> DataFrame:
    return accounts.monthly_bill_summary(Feeds(spark, feed_dir).transactions, card, year, month)


def monthly_bill_with_summary(spark: SparkSession, feed_dir: str, card: str = DEFAULT_CARD, year: int = DEFAULT_YEAR,
                              month: int = DEFAULT_MONTH) -> DataFrame:
    return accounts.monthly_bill_with_summary(Feeds(spark, feed_dir).transactions, card, year, month)


def card_transactions_between(spark: SparkSession, feed_dir: str, card: str = DEFAULT_CARD,
                              start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return accounts.card_transactions_between(Feeds(spark, feed_dir).transactions, card, start, end)


def card_range_summary(spark: SparkSession, feed_dir: str, card: str = DEFAULT_CARD,
                       start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return accounts.card_range_summary(Feeds(spark, feed_dir).transactions, card, start, end)


def transaction_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return accounts.transaction_summary(Feeds(spark, feed_dir).transactions)


# Spending reports -----------------------------------------------------------

def transaction_counts_by_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.transaction_counts_by_type(Feeds(spark, feed_dir).transactions)


def customer_counts_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.customer_counts_by_state(Feeds(spark, feed_dir).current_customer_columns("ssn", "cust_state"))


def spend_by_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.spend_by_customer(Feeds(spark, feed_dir).transactions)


def top_customers(spark: SparkSession, feed_dir: str, n: int = 10) -> DataFrame:
    return spending.top_customers(Feeds(spark, feed_dir).transactions, n)


def largest_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.largest_transactions(Feeds(spark, feed_dir).transactions)


def monthly_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.monthly_counts(Feeds(spark, feed_dir).transactions)


def monthly_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.monthly_totals(Feeds(spark, feed_dir).transactions)


def monthly_counts_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.monthly_counts_by_year(Feeds(spark, feed_dir).transactions)


def top_months(spark: SparkSession, feed_dir: str, n: int = 3) -> DataFrame:
    return spending.top_months(Feeds(spark, feed_dir).transactions, n)


def rank_months(spark: SparkSession, feed_dir: str, n: int = 3) -> DataFrame:
    return spending.rank_months(Feeds(spark, feed_dir).transactions, n)


def flag_top_months(spark: SparkSession, feed_dir: str, n: int = 5) -> DataFrame:
    return spending.flag_top_months(Feeds(spark, feed_dir).transactions, n)


def monthly_spend_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spending.monthly_spend_report(Feeds(spark, feed_dir).transactions)


def state_type_spend(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return spending.state_type_spend(f.transactions, f.current_customer_columns("ssn", "cust_state"))


def zip_month_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return spending.zip_month_activity(f.transactions, f.current_customer_columns("ssn", "cust_zip"))


def branch_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return spending.branch_scorecard(f.transactions, f.branches)


def customer_spend_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    people = f.current_customer_columns("ssn", "first_name", "last_name", "cust_state")
    return spending.customer_spend_profile(people, f.transactions)


def customer_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    return segments.customer_segments(Feeds(spark, feed_dir).transactions)


# Branch spending distribution ----------------------------------------------

def _type_totals(spark: SparkSession, feed_dir: str, transaction_type: str) -> DataFrame:
    return distribution.category_spend_by_branch(Feeds(spark, feed_dir).transactions, transaction_type)


def category_spend_by_branch(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return _type_totals(spark, feed_dir, transaction_type)


def branch_city_spend(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return distribution.attach_branch_city(
        _type_totals(spark, feed_dir, transaction_type), Feeds(spark, feed_dir).branches
    )


def customer_spend_box(spark: SparkSession, feed_dir: str) -> DataFrame:
    return distribution.customer_spend_box(Feeds(spark, feed_dir).transactions)


def branch_spend_stats(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return distribution.branch_spend_stats(_type_totals(spark, feed_dir, transaction_type))


def top_branch(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return distribution.top_branch(
        _type_totals(spark, feed_dir, transaction_type), Feeds(spark, feed_dir).branches
    )


def box_summary(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return distribution.box_summary(_type_totals(spark, feed_dir, transaction_type))


def box_outliers(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE) -> DataFrame:
    return distribution.box_outliers(_type_totals(spark, feed_dir, transaction_type))


def histogram(spark: SparkSession, feed_dir: str, transaction_type: str = DEFAULT_TYPE, bins: int = 10) -> DataFrame:
    return distribution.histogram(_type_totals(spark, feed_dir, transaction_type), bins)


# Data quality ---------------------------------------------------------------

def transaction_field_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.transaction_field_checks(Feeds(spark, feed_dir).transactions)


def customer_field_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.customer_field_checks(Feeds(spark, feed_dir).raw("customer_feed"))


def branch_field_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.branch_field_checks(Feeds(spark, feed_dir).raw("branch_feed"))


def unknown_values(spark: SparkSession, feed_dir: str, table: str = "card_transactions", column: str = "CREDIT_CARD_NO",
                   known_table: str = "customer_feed", known_column: str = "CREDIT_CARD_NO", max_distance: int = 3) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return nearest.unknown_values(f.raw(table), column, f.raw(known_table), known_column, max_distance)


def orphan_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.orphan_transactions(f.transactions, f.branches, f.customers)


def distinct_transaction_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.distinct_values(Feeds(spark, feed_dir).transactions, "transaction_type")


def distinct_customer_states(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.distinct_values(Feeds(spark, feed_dir).customers, "cust_state")


def card_customer_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.card_customer_mismatch(f.transactions, f.customers)


def customers_without_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.customers_without_transactions(f.customers, f.transactions)


def branches_without_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.branches_without_transactions(f.branches, f.transactions)


def data_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.data_quality_report(f.raw("card_transactions"), f.raw("customer_feed"), f.raw("branch_feed"))


def duplicate_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.duplicate_transactions(Feeds(spark, feed_dir).transactions)


def unusual_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.unusual_transactions(Feeds(spark, feed_dir).transactions)


def late_arrivals(spark: SparkSession, feed_dir: str, lag_days: int = 3) -> DataFrame:
    return quality.late_arrivals(Feeds(spark, feed_dir).transactions, lag_days)


# Approximate aggregates -----------------------------------------------------

def approx_distinct_cards_by_branch_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_distinct_cards_by_branch_month(Feeds(spark, feed_dir).transactions)


def approx_value_quantiles_by_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_value_quantiles_by_type(Feeds(spark, feed_dir).transactions)


def approx_customer_spend_box(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_customer_spend_box(Feeds(spark, feed_dir).transactions)


def approx_top_spenders(spark: SparkSession, feed_dir: str, n: int = 100) -> DataFrame:
    return approx.approx_top_spenders(Feeds(spark, feed_dir).transactions, n)
