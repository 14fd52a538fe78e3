"""The bank's feeds in one folder, as the raw and cleaned frames the reports start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators.cleaning import clean_branches, clean_customers, clean_transactions
from creditlake.operators.customers import current_customers
from creditlake.operators.loans import applications
from creditlake.plans.storage import shared_root
from creditlake.sources import feeds


@dataclass
class Feeds:
    """Lazy access to the feeds stored as ``<feed_dir>/<name>.parquet``.

    ``transactions_table`` names a stored table of cleaned transactions (such
    as the one ``warehouse.store_transactions_by_id`` writes, bucketed by id) to
    use instead of cleaning the raw feed on every report.
    """

    spark: SparkSession
    feed_dir: str
    transactions_table: str | None = None

    def __post_init__(self):
        shared_root(self.spark)  # reports that checkpoint need a folder

    def raw(self, name: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.feed_dir, name)

    @property
    def transactions(self) -> DataFrame:
        """Cleaned transactions (repeated messages still present unless read from a stored table)."""
        if self.transactions_table:
            return self.spark.read.table(self.transactions_table)
        return clean_transactions(self.raw("card_transactions"))

    @property
    def branches(self) -> DataFrame:
        return clean_branches(self.raw("branch_feed"))

    @property
    def customers(self) -> DataFrame:
        """Cleaned customer rows, every version and repeat kept."""
        return clean_customers(self.raw("customer_feed"))

    @property
    def current_customers(self) -> DataFrame:
        """One cleaned row per SSN: its latest version."""
        return current_customers(self.raw("customer_feed"))

    def current_customer_columns(self, *columns: str) -> DataFrame:
        """The latest version of every SSN with these columns only, so that the scan reads no others."""
        return current_customers(self.raw("customer_feed"), columns)

    @property
    def applications(self) -> DataFrame:
        """Distinct loan application records from successful responses."""
        return applications(self.raw("loan_responses"))
