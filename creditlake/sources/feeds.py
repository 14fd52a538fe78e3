"""Declared schemas of the bank's five raw feeds, and a reader for stored feeds.

Field names keep the feeds' upper case (the loan and edit feeds are lower case).
Reading with a declared schema instead of inferring it keeps types stable across
loads and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BRANCH_FEED_SCHEMA = _schema(
    ("BRANCH_CODE", LongType()),
    ("BRANCH_NAME", StringType()),
    ("BRANCH_STREET", StringType()),
    ("BRANCH_CITY", StringType()),
    ("BRANCH_STATE", StringType()),
    ("BRANCH_ZIP", LongType()),
    ("BRANCH_PHONE", StringType()),
    ("LAST_UPDATED", StringType()),
)

CUSTOMER_FEED_SCHEMA = _schema(
    ("SSN", LongType()),
    ("FIRST_NAME", StringType()),
    ("MIDDLE_NAME", StringType()),
    ("LAST_NAME", StringType()),
    ("CREDIT_CARD_NO", StringType()),
    ("STREET_NAME", StringType()),
    ("APT_NO", StringType()),
    ("CUST_CITY", StringType()),
    ("CUST_STATE", StringType()),
    ("CUST_COUNTRY", StringType()),
    ("CUST_ZIP", StringType()),
    ("CUST_PHONE", StringType()),
    ("CUST_EMAIL", StringType()),
    ("LAST_UPDATED", StringType()),
)

TRANSACTION_FEED_SCHEMA = _schema(
    ("TRANSACTION_ID", LongType()),
    ("CREDIT_CARD_NO", StringType()),
    ("CUST_SSN", LongType()),
    ("BRANCH_CODE", LongType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_VALUE", DoubleType()),
    ("YEAR", LongType()),
    ("MONTH", LongType()),
    ("DAY", LongType()),
    ("RECEIVED_AT", TimestampType()),
)

LOAN_RESPONSE_SCHEMA = _schema(
    ("response_id", LongType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

ACCOUNT_EDIT_SCHEMA = _schema(
    ("edit_id", LongType()),
    ("requested_at", TimestampType()),
    ("channel", StringType()),
    ("match_column", StringType()),
    ("match_value", StringType()),
    ("set_column", StringType()),
    ("new_value", StringType()),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "branch_feed": BRANCH_FEED_SCHEMA,
    "customer_feed": CUSTOMER_FEED_SCHEMA,
    "card_transactions": TRANSACTION_FEED_SCHEMA,
    "loan_responses": LOAN_RESPONSE_SCHEMA,
    "account_edits": ACCOUNT_EDIT_SCHEMA,
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one stored feed (``<feed_dir>/<name>.parquet``) with its declared schema."""
    if name not in FEED_SCHEMAS:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEED_SCHEMAS)}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feed_dir, name))


def branch_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "branch_feed")


def customer_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "customer_feed")


def transaction_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "card_transactions")


def loan_responses(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "loan_responses")


def account_edits(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "account_edits")
