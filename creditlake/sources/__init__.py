"""Readers and writers for the bank's feeds: Parquet, JSON Lines, HTTP and JDBC."""

from creditlake.sources.feeds import (
    FEED_SCHEMAS,
    account_edits,
    branch_feed,
    customer_feed,
    loan_responses,
    read_feed,
    transaction_feed,
)

__all__ = [
    "FEED_SCHEMAS",
    "account_edits",
    "branch_feed",
    "customer_feed",
    "loan_responses",
    "read_feed",
    "transaction_feed",
]
