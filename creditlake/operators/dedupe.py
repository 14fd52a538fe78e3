"""Repeated messages and customer versions.

Transaction messages sharing an id are identical copies, so any copy serves.
Filter first and keep only the columns a report needs, then deduplicate: the
shuffle moves only those columns of only the selected rows, and local copies are
removed before it. Whole rows are compared, which lets Spark use hash aggregates
where keeping any one row per id would sort.

Customer versions are reduced with ``max_by`` inside a grouping on the SSN.
Unlike a window, the aggregate is combined map-side, so a customer with very
many versions still sends one row per partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions import parse_instant


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """Keep each transaction once; ``tx`` has the id, and rows sharing an id are identical."""
    return tx.distinct()


def version_order(stamp_text: Column) -> Column:
    """Ordering key of a version: by instant (null or unreadable oldest), then raw text."""
    ts = parse_instant(stamp_text)
    return F.struct(
        ts.isNotNull().alias("has_instant"),
        F.coalesce(ts, F.lit(0).cast("timestamp")).alias("instant"),
        F.coalesce(stamp_text, F.lit("")).alias("text"),
    )


def latest_versions(feed: DataFrame, key: str = "SSN", stamp: str = "LAST_UPDATED") -> DataFrame:
    """One row per key: the version with the latest stamp instant, then the greatest stamp text.

    Works on any frame with the key and raw stamp columns; all columns are kept.
    """
    payload = F.struct(*[F.col(c) for c in feed.columns])
    latest = (
        feed.groupBy(key)
        .agg(F.max_by(payload, version_order(F.col(stamp))).alias("_latest"))
        .select("_latest.*")
    )
    return latest
