"""Load jobs: clean the card feeds and store them as tables.

Each job reads its feed with the declared schema, cleans it in one projection
and replaces the stored table through a full new snapshot (see ``storage``), so
a failed run leaves the previous table readable and a repeated run replaces,
never appends. Jobs return the stored table read back, so callers see exactly
what was written.

Tables live in a catalog namespace (default ``creditlake``); their files go
under ``root``, by default a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators.cleaning import clean_branches, clean_customers, clean_transactions
from creditlake.operators.dedupe import distinct_transactions
from creditlake.operators.customers import (
    CUSTOMER_COLUMNS,
    customer_version_history as version_history,
    merge_customer_versions as merge_versions,
)
from creditlake.operators.enrichment import enriched_transactions as enriched
from creditlake.operators.quality import dedupe_transactions as distinct_messages
from creditlake.operators.repair import repair_transactions as repair
from creditlake.operators.spending import monthly_statements as statements
from creditlake.plans.feeds import Feeds
from creditlake.plans.storage import ensure_namespace, read_table, replace_table, run_folder, stored

DEFAULT_NAMESPACE = "creditlake"


def _target(spark: SparkSession, namespace: str, root: str | None, job: str) -> str:
    root = root or run_folder(spark, job)
    ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    return root


def _store(spark: SparkSession, df: DataFrame, table: str, namespace: str, root: str | None, job: str) -> DataFrame:
    root = _target(spark, namespace, root, job)
    name = f"{namespace}.{table}"
    replace_table(df, name, root)
    return read_table(spark, name)


def ingest_branches(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                    root: str | None = None) -> DataFrame:
    """Store the cleaned branches table (padded ZIP, laid-out phone, instant stamp)."""
    feed = Feeds(spark, feed_dir).raw("branch_feed")
    return _store(spark, clean_branches(feed), "branches", namespace, root, "ingest_branches")


def ingest_customers(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                     root: str | None = None) -> DataFrame:
    """Store the cleaned customers table, every feed row kept."""
    feed = Feeds(spark, feed_dir).raw("customer_feed")
    return _store(spark, clean_customers(feed), "customers", namespace, root, "ingest_customers")


def ingest_transactions(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                        root: str | None = None) -> DataFrame:
    """Store the cleaned transactions table, every message kept, with date and key."""
    feed = Feeds(spark, feed_dir).raw("card_transactions")
    return _store(spark, clean_transactions(feed), "transactions", namespace, root, "ingest_transactions")


def load_card_warehouse(spark: SparkSession, feed_dir: str, namespace: str = "card_warehouse",
                        root: str | None = None) -> DataFrame:
    """Create the namespace if absent and replace the branches, customers and transactions tables.

    Returns one row per stored table with the row count read back from storage.
    """
    root = _target(spark, namespace, root, "load_card_warehouse")
    f = Feeds(spark, feed_dir)
    tables = {
        "branches": clean_branches(f.raw("branch_feed")),
        "customers": clean_customers(f.raw("customer_feed")),
        "transactions": clean_transactions(f.raw("card_transactions")),
    }
    for table, df in tables.items():
        replace_table(df, f"{namespace}.{table}", root)
    counts = [
        read_table(spark, f"{namespace}.{t}").agg(F.count("*").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dedupe_transactions(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                        root: str | None = None) -> DataFrame:
    """Store each transaction message once, feed columns under lower-case names."""
    feed = Feeds(spark, feed_dir).raw("card_transactions")
    return _store(spark, distinct_messages(feed), "transactions_once", namespace, root, "dedupe_transactions")


def repair_transactions(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                        root: str | None = None) -> DataFrame:
    """Store repaired transactions, and those that stay unusable in a quarantine table; returns both."""
    root = _target(spark, namespace, root, "repair_transactions")
    f = Feeds(spark, feed_dir)
    rows = stored(repair(f.transactions, f.customers, f.branches))
    tables = {f"{namespace}.repaired_transactions": "problem is null", f"{namespace}.quarantined_transactions": "problem is not null"}
    for table, condition in tables.items():
        replace_table(rows.where(condition), table, root)
    good, bad = (read_table(spark, table) for table in tables)
    return good.unionByName(bad)


def monthly_statements(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                       root: str | None = None) -> DataFrame:
    """Store count and total per card, year and month."""
    tx = Feeds(spark, feed_dir).transactions
    return _store(spark, statements(tx), "monthly_statements", namespace, root, "monthly_statements")


def customer_version_history(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                             root: str | None = None) -> DataFrame:
    """Store every customer version with its validity period."""
    feed = Feeds(spark, feed_dir).raw("customer_feed")
    return _store(spark, version_history(feed), "customer_history", namespace, root, "customer_history")


def enriched_transactions(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE,
                          root: str | None = None) -> DataFrame:
    """Store each transaction once with its branch's location and the customer's home as of its date."""
    f = Feeds(spark, feed_dir)
    rows = enriched(f.transactions, version_history(f.raw("customer_feed")), f.branches)
    return _store(spark, rows, "enriched_transactions", namespace, root, "enriched_transactions")


def merge_customer_feed(spark: SparkSession, batch_feed: DataFrame, table: str, root: str) -> DataFrame:
    """Upsert a customer feed batch into the stored current-customers table ``table``.

    The merged result is written as a new snapshot before the table switches to
    it, so an interrupted merge leaves the stored table as it was.
    """
    stored = read_table(spark, table) if spark.catalog.tableExists(table) else None
    merged = merge_versions(stored, batch_feed)
    replace_table(merged, table, root)
    return read_table(spark, table)


def merge_customer_versions(spark: SparkSession, feed_dir: str, table: str | None = None,
                            namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Merge the customer feed into a current-customers table keyed by SSN.

    ``table`` names the stored table to merge into; by default each run gets a
    new one. The feed arrives as two batches; which of them a version is in makes no
    difference. The returned rows are the stored table's customer columns.
    """
    root = _target(spark, namespace, root, "merge_customer_versions")
    feed = Feeds(spark, feed_dir).raw("customer_feed")
    table = table or f"{namespace}.current_customers_{uuid.uuid4().hex[:12]}"
    second = F.pmod(F.xxhash64("SSN", "LAST_UPDATED"), F.lit(2)) == 1
    merge_customer_feed(spark, feed.where(~second), table, root)
    return merge_customer_feed(spark, feed.where(second), table, root).select(*CUSTOMER_COLUMNS)


def store_transactions_by_card(spark: SparkSession, feed_dir: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None,
                               row_group_bytes: int = 32 << 20) -> DataFrame:
    """Store the cleaned transactions once per id, ordered by card and date, for bills and card reports.

    Each card's transactions lie together, so a report on one card skips all row groups but one or two by
    their smallest and largest card number. Bloom filters do the same for a single transaction or customer. Use the table with
    ``Feeds(spark, feed_dir, transactions_table="<namespace>.transactions_by_card")``.
    """
    root = _target(spark, namespace, root, "transactions_by_card")
    order = ["credit_card_no", "transaction_date", "transaction_id"]
    tx = distinct_transactions(clean_transactions(Feeds(spark, feed_dir).raw("card_transactions")))
    filters = {f"parquet.bloom.filter.enabled#{column}": "true" for column in ("transaction_id", "cust_ssn")}
    table = f"{namespace}.transactions_by_card"
    replace_table(tx.repartitionByRange(*order).sortWithinPartitions(*order), table, root, options={"parquet.block.size": str(row_group_bytes)} | filters)
    return read_table(spark, table)


def store_transactions_by_id(spark: SparkSession, feed_dir: str, table: str = f"{DEFAULT_NAMESPACE}.transactions_by_id",
                             buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Store the cleaned transactions once per id, bucketed and sorted by transaction id.

    Reports read from this table deduplicate without a shuffle: the buckets
    already place every copy of an id in the same task, so Spark plans the
    deduplication as a local aggregate. Each run writes a new bucketed
    snapshot table and then points the view ``table`` at it, so readers never
    see a half-written table. ``buckets`` defaults to the session's shuffle
    partitions; size it so one bucket is a few hundred megabytes.
    """
    namespace = table.split(".")[0] if "." in table else DEFAULT_NAMESPACE
    root = _target(spark, namespace, root, "transactions_by_id")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tx = distinct_transactions(clean_transactions(Feeds(spark, feed_dir).raw("card_transactions")))
    leaf = table.split(".")[-1]
    snapshot = f"{namespace}.{leaf}_{uuid.uuid4().hex[:12]}"
    (tx.write.bucketBy(n, "transaction_id").sortBy("transaction_id")
       .option("path", f"{root}/{namespace}/{snapshot.split('.')[-1]}")
       .saveAsTable(snapshot))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {snapshot}")
    return read_table(spark, table)
