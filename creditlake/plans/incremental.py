"""Incremental transaction load: whole months of arrivals, resumable after a stop.

A message belongs to the calendar month (UTC) in which it was received. Repeated
messages are identical copies with the same arrival time, so they share a month, where
they are removed before writing. A month is closed once a message received after its end
has been seen; until then more messages may follow.

One run loads all months that are not recorded as done, in a single job that
replaces their partitions (``load_month=YYYY-MM``) whole, and only then records
the closed ones. The open month is loaded again by every run. So a run stopped half way is
simply repeated, and the table does not depend on stops, restarts or how often the load ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import utc_date
from creditlake.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from creditlake.operators.dedupe import distinct_transactions
from creditlake.plans.feeds import Feeds
from creditlake.plans.storage import read_if_present, run_folder


def recorded_months(spark: SparkSession, progress_dir: str) -> list[str]:
    """The months recorded as loaded for good, oldest first."""
    done = read_if_present(spark, progress_dir, "load_month string")
    return [] if done is None else sorted(r.load_month for r in done.distinct().collect())


def run_incremental_load(spark: SparkSession, feed: DataFrame, target_dir: str, progress_dir: str,
                         through: str | None = None) -> list[str]:
    """Load every month not yet recorded, up to ``through`` (``YYYY-MM``) if given; returns those months."""
    month = F.date_format(utc_date("RECEIVED_AT"), "yyyy-MM")
    done = recorded_months(spark, progress_dir)
    new = feed.where(month > done[-1]) if done else feed
    months = sorted(r.load_month for r in new.select(month.alias("load_month")).distinct().collect())
    wanted = [m for m in months if through is None or m <= through]
    if not wanted:
        return []
    rows = clean_transactions(new.where(month <= wanted[-1])).select(*TRANSACTION_COLUMNS)
    label = F.date_format(utc_date("received_at"), "yyyy-MM")
    (distinct_transactions(rows).withColumn("load_month", label)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(target_dir))
    closed = [m for m in wanted if m < months[-1]]
    if closed:
        spark.createDataFrame([(m,) for m in closed], "load_month string").coalesce(1).write.mode("append").parquet(progress_dir)
    return wanted


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The loaded transactions, one row per transaction id, without the month of arrival."""
    return spark.read.parquet(target_dir).select(*TRANSACTION_COLUMNS)


def incremental_transaction_load(spark: SparkSession, feed_dir: str, first_through: str = "2022-12") -> DataFrame:
    """Load the feed in two runs: the months up to ``first_through``, then all others."""
    base = run_folder(spark, "incremental_transaction_load")
    target, progress = f"{base}/transactions", f"{base}/progress"
    feed = Feeds(spark, feed_dir).raw("card_transactions")
    run_incremental_load(spark, feed, target, progress, first_through)
    run_incremental_load(spark, feed, target, progress)
    return read_loaded(spark, target)
