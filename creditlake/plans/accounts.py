"""Jobs that change stored customer records.

Both jobs write what changes to new files and only then switch the table to
them, so a failure at any point leaves the stored table as it was. A single update
rewrites the files that it touches; the edit log writes a complete new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators.accounts import account_lookup, conditional_update
from creditlake.operators.customers import CUSTOMER_COLUMNS, merge_customer_versions as merge_versions
from creditlake.operators.edits import edit_outcomes
from creditlake.plans.feeds import Feeds
from creditlake.plans.file_table import current_version, rewrite_files
from creditlake.plans.storage import read_table, replace_table
from creditlake.plans.warehouse import DEFAULT_NAMESPACE, _target


def persist_update(spark: SparkSession, folder: str, match_column: str, match_value, set_column: str, new_value) -> DataFrame:
    """Set one column to a constant in every stored row matching a value, durably.

    ``folder`` holds a table of ``file_table``. Both column names are checked against it first; an unknown
    name raises before anything is written. Only files with a matching row are rewritten, and a change by
    another writer in the meantime is kept. Returns the stored table read back.
    """
    empty = spark.createDataFrame([], current_version(spark, folder).schema)
    conditional_update(empty, match_column, match_value, set_column, new_value)
    return rewrite_files(
        spark,
        folder,
        touched=lambda rows: account_lookup(rows, match_column, match_value),
        change=lambda rows: conditional_update(rows, match_column, match_value, set_column, new_value),
    ).read(spark)


def apply_edit_log(spark: SparkSession, customers: DataFrame, edits: DataFrame, namespace: str,
                   root: str) -> tuple[DataFrame, DataFrame]:
    """Apply the edit log to a current-customers frame; store the result and the rejected edits.

    Returns the stored customers and rejected-edits tables, read back.
    """
    final, rejected = edit_outcomes(customers, edits)
    replace_table(rejected, f"{namespace}.rejected_account_edits", root)
    replace_table(final, f"{namespace}.edited_customers", root)
    return (read_table(spark, f"{namespace}.edited_customers"),
            read_table(spark, f"{namespace}.rejected_account_edits"))


def _edit_run(spark: SparkSession, feed_dir: str, namespace: str, root: str | None):
    root = _target(spark, namespace, root, "account_edits")
    f = Feeds(spark, feed_dir)
    current = merge_versions(None, f.raw("customer_feed")).select(*CUSTOMER_COLUMNS)
    return apply_edit_log(spark, current, f.raw("account_edits"), namespace, root)


def apply_account_edits(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                        root: str | None = None) -> DataFrame:
    """Apply the logged change requests in order to the current customers; the stored result."""
    customers, _ = _edit_run(spark, feed_dir, namespace, root)
    return customers


def invalid_account_edits(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                          root: str | None = None) -> DataFrame:
    """The change requests that changed nothing, kept in their own table, with the reason."""
    _, rejected = _edit_run(spark, feed_dir, namespace, root)
    return rejected
