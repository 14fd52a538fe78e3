"""Cleaning of the three card feeds into the branches, customers and transactions tables.

Each cleaner is one projection over the feed: it keeps every row, renames fields
to lower snake case and derives the cleaned columns. Catalyst collapses it into
the scan's stage, and columns a later step does not use are never computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions import (
    date_key,
    format_phone,
    lower_case,
    parse_instant,
    real_date,
    street_address,
    title_case,
    to_amount,
    zip_text,
)
from creditlake.operators.expected_views import BRANCHES, CUSTOMERS, TX, with_views

BRANCH_COLUMNS = [
    "branch_code", "branch_name", "branch_street", "branch_city", "branch_state",
    "branch_zip", "branch_phone", "last_updated",
]

CUSTOMER_COLUMNS = [
    "ssn", "first_name", "middle_name", "last_name", "credit_card_no", "street_name",
    "apt_no", "full_street_address", "cust_city", "cust_state", "cust_country",
    "cust_zip", "cust_phone", "cust_email", "last_updated",
]

TRANSACTION_COLUMNS = [
    "transaction_id", "credit_card_no", "cust_ssn", "branch_code", "transaction_type",
    "transaction_value", "year", "month", "day", "timeid", "transaction_date",
    "received_at",
]

# The feed's own transaction fields under lower-case names (raw double value).
RAW_TRANSACTION_COLUMNS = [
    "transaction_id", "credit_card_no", "cust_ssn", "branch_code", "transaction_type",
    "transaction_value", "year", "month", "day", "received_at",
]


def clean_branches(feed: DataFrame) -> DataFrame:
    """Branches table: ZIP padded to five characters (null becomes 99999), phone laid out."""
    return feed.select(
        F.col("BRANCH_CODE").alias("branch_code"),
        F.col("BRANCH_NAME").alias("branch_name"),
        F.col("BRANCH_STREET").alias("branch_street"),
        F.col("BRANCH_CITY").alias("branch_city"),
        F.col("BRANCH_STATE").alias("branch_state"),
        zip_text("BRANCH_ZIP").alias("branch_zip"),
        format_phone("BRANCH_PHONE").alias("branch_phone"),
        parse_instant("LAST_UPDATED").alias("last_updated"),
    )


def clean_customers(feed: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Customers table: name case fixed, phone laid out, full street address added.

    Every feed row is kept, versions and repeats included. Columns named in
    ``keep`` are carried through unchanged after the table's own columns.
    """
    return feed.select(
        F.col("SSN").alias("ssn"),
        title_case("FIRST_NAME").alias("first_name"),
        lower_case("MIDDLE_NAME").alias("middle_name"),
        title_case("LAST_NAME").alias("last_name"),
        F.col("CREDIT_CARD_NO").alias("credit_card_no"),
        F.col("STREET_NAME").alias("street_name"),
        F.col("APT_NO").alias("apt_no"),
        street_address("STREET_NAME", "APT_NO").alias("full_street_address"),
        F.col("CUST_CITY").alias("cust_city"),
        F.col("CUST_STATE").alias("cust_state"),
        F.col("CUST_COUNTRY").alias("cust_country"),
        F.col("CUST_ZIP").alias("cust_zip"),
        format_phone("CUST_PHONE").alias("cust_phone"),
        F.col("CUST_EMAIL").alias("cust_email"),
        parse_instant("LAST_UPDATED").alias("last_updated"),
        *[F.col(c) for c in keep],
    )


def raw_transactions(feed: DataFrame) -> DataFrame:
    """The transaction feed's fields under lower-case names, values unchanged."""
    return feed.select(*[F.col(c.upper()).alias(c) for c in RAW_TRANSACTION_COLUMNS])


def clean_transactions(feed: DataFrame) -> DataFrame:
    """Transactions table: exact two-decimal amount, real date and its yyyyMMdd key.

    An impossible date (February 30, day 0) or a missing part gives a null date
    and key; the row is kept.
    """
    return feed.select(
        F.col("TRANSACTION_ID").alias("transaction_id"),
        F.col("CREDIT_CARD_NO").alias("credit_card_no"),
        F.col("CUST_SSN").alias("cust_ssn"),
        F.col("BRANCH_CODE").alias("branch_code"),
        F.col("TRANSACTION_TYPE").alias("transaction_type"),
        to_amount("TRANSACTION_VALUE").alias("transaction_value"),
        F.col("YEAR").alias("year"),
        F.col("MONTH").alias("month"),
        F.col("DAY").alias("day"),
        date_key("YEAR", "MONTH", "DAY").alias("timeid"),
        real_date("YEAR", "MONTH", "DAY").alias("transaction_date"),
        F.col("RECEIVED_AT").alias("received_at"),
    )


# Expected-result SQL (DuckDB, over the raw feeds); tests compare the cleaners with it.

CLEAN_BRANCHES_SQL = with_views(BRANCHES) + "SELECT * FROM br"

CLEAN_CUSTOMERS_SQL = with_views(CUSTOMERS) + "SELECT * FROM cust"

CLEAN_TRANSACTIONS_SQL = with_views(TX) + "SELECT * FROM tx_all"

DISTINCT_CLEAN_TRANSACTIONS_SQL = with_views(TX) + "SELECT * FROM tx"

FEED_TABLE_COUNTS_SQL = """
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM branch_feed
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM customer_feed
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM card_transactions"""

BRANCH_CITIES_SQL = with_views(BRANCHES) + "SELECT branch_code, branch_city FROM br"
