"""Customer versions: the current table, version history and version merges.

The feed sends a new version of a customer whenever a detail changes. A
version's order is its LAST_UPDATED instant (offsets honoured; a null or
unreadable stamp is older than any other), then its raw stamp text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.operators.cleaning import CUSTOMER_COLUMNS, clean_customers
from creditlake.operators.dedupe import latest_versions, version_order
from creditlake.operators.expected_views import CUSTOMERS, STAMP, phone, title, with_views

# Raw stamp text kept beside a stored current customer, so later merges order
# versions that share an instant exactly as a merge of the whole feed does.
VERSION_TEXT = "version_text"

HISTORY_COLUMNS = [
    "ssn", "version", "valid_from", "valid_to", "is_current", "last_name",
    "full_street_address", "cust_city", "cust_state", "cust_zip", "cust_phone", "cust_email",
]


def current_customers(customer_feed: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """One cleaned row per SSN: its latest version. ``columns`` includes the SSN."""
    stamped = clean_customers(customer_feed.withColumn(VERSION_TEXT, F.col("LAST_UPDATED")), keep=[VERSION_TEXT])
    return latest_versions(stamped.select(*columns, VERSION_TEXT), "ssn", VERSION_TEXT).select(*columns)


def versioned_customers(customer_feed: DataFrame) -> DataFrame:
    """Cleaned latest version per SSN of a feed batch, with its raw stamp text."""
    latest = latest_versions(customer_feed).withColumn(VERSION_TEXT, F.col("LAST_UPDATED"))
    return clean_customers(latest, keep=[VERSION_TEXT])


def merge_customer_versions(stored: DataFrame | None, batch_feed: DataFrame) -> DataFrame:
    """Merge a feed batch into a stored current-customers table (with version text).

    Per SSN the latest version wins, stored or new; a stored version is replaced
    only by a strictly later one, so merging batches in any split or order, or
    twice, gives the same table. The reduction is a ``max_by`` aggregate, which
    is combined map-side before the shuffle on the SSN.
    """
    incoming = versioned_customers(batch_feed)
    both = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
    payload = F.struct(*[F.col(c) for c in both.columns])
    return (
        both.groupBy("ssn")
        .agg(F.max_by(payload, version_order(F.col(VERSION_TEXT))).alias("_v"))
        .select("_v.*")
    )


def customer_version_history(customer_feed: DataFrame) -> DataFrame:
    """Every distinct version of every customer with the period it was current.

    Versions (distinct SSN and raw stamp) are numbered from 1 in version order;
    ``valid_from`` is the version's instant, ``valid_to`` the next version's
    ``valid_from``, and only the last version is current. Contact and address
    columns are cleaned as in the customers table.

    A window over each SSN would sort a customer's versions in one task. Here
    the versions are range-partitioned on (SSN, version order), so a customer
    with very many versions spans several partitions. Rows are numbered within
    their (partition, SSN) slice; a small table with one row per slice gives
    each slice its offset, the SSN's version count and the first instant of the
    following slice, which is joined back to finish the numbering. The sliced
    rows are checkpointed so every step sees the same placement.
    """
    versions = (
        customer_feed.dropDuplicates(["SSN", "LAST_UPDATED"])
        .withColumn("_order", version_order(F.col("LAST_UPDATED")))
    )
    cleaned = clean_customers(versions, keep=["_order"])
    # The slice a row falls in is stored once: recomputing a range partitioning
    # could place rows differently, and both the numbering and the slice table
    # must see the same placement.
    ranged = (cleaned.repartitionByRange("ssn", "_order")
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    in_slice = Window.partitionBy("_slice", "ssn").orderBy("_order")
    numbered = ranged.select(
        "*",
        F.row_number().over(in_slice).alias("_rn"),
        F.lead("last_updated").over(in_slice).alias("_next_in_slice"),
        F.lead("_order").over(in_slice).isNull().alias("_last_in_slice"),
    )
    slices = numbered.groupBy("_slice", "ssn").agg(
        F.count("*").alias("_n"),
        F.min_by("last_updated", "_order").alias("_first_instant"),
    )
    by_ssn = Window.partitionBy("ssn").orderBy("_slice")
    placed = slices.select(
        "_slice",
        "ssn",
        F.coalesce(F.sum("_n").over(by_ssn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("ssn")).alias("_versions"),
        F.lead("_first_instant").over(by_ssn).alias("_next_slice_instant"),
        F.lead("_slice").over(by_ssn).isNull().alias("_last_slice"),
    )
    joined = numbered.join(placed, ["_slice", "ssn"])
    version = (F.col("_offset") + F.col("_rn")).cast("int")
    return joined.select(
        "ssn",
        version.alias("version"),
        F.col("last_updated").alias("valid_from"),
        F.when(F.col("_last_in_slice"), F.col("_next_slice_instant"))
        .otherwise(F.col("_next_in_slice")).alias("valid_to"),
        (F.col("_last_in_slice") & F.col("_last_slice")).alias("is_current"),
        "last_name", "full_street_address", "cust_city", "cust_state", "cust_zip",
        "cust_phone", "cust_email",
    )


__all__ = [
    "CUSTOMER_COLUMNS",
    "HISTORY_COLUMNS",
    "VERSION_TEXT",
    "current_customers",
    "customer_version_history",
    "merge_customer_versions",
    "versioned_customers",
]


# Expected-result SQL (DuckDB, over the raw feed); tests compare the operators with it.

CURRENT_CUSTOMERS_SQL = with_views(CUSTOMERS) + "SELECT * FROM cur"

CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (SSN, LAST_UPDATED) * FROM customer_feed),
o AS (SELECT *, timezone('UTC', try_strptime(LAST_UPDATED, '{STAMP}')) AS ts FROM v)
SELECT SSN AS ssn, CAST(row_number() OVER w AS INTEGER) AS version, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(SSN) OVER w IS NULL AS is_current,
       {title('LAST_NAME')} AS last_name, concat_ws(',', STREET_NAME, APT_NO) AS full_street_address,
       CUST_CITY AS cust_city, CUST_STATE AS cust_state, CUST_ZIP AS cust_zip,
       {phone('CUST_PHONE')} AS cust_phone, CUST_EMAIL AS cust_email
FROM o WINDOW w AS (PARTITION BY SSN ORDER BY ts ASC NULLS FIRST, LAST_UPDATED ASC NULLS FIRST)"""
