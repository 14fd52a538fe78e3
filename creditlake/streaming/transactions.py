"""Structured Streaming jobs over the card transaction feed.

The feed arrives as Parquet files in a landing folder, read in arrival order
(oldest file first) with the declared feed schema. Every job keeps its progress
and state in a checkpoint folder, so a stopped job restarts where it left off,
and writes through an exactly-once sink:

- ``ingest``: cleaned messages, each transaction once, appended to a Parquet
  file sink (the sink's own commit log makes each batch visible exactly once).
  Only this job keeps the ids it has seen; the others read its table as a stream.
- ``branch totals`` and ``card month totals``: running aggregates in update
  mode. Each batch's changed rows are written to a change log under their batch
  id, replacing any earlier attempt of that batch, so a replayed batch is never
  counted twice; the current table is the latest change per key.
- ``daily type totals``: each batch's on-time messages are aggregated per
  (date, type) and merged into a snapshot of the open days; a day is written to
  the closed table once the arrival clock passes its close (00:00 UTC four days
  after the date), so each day is written exactly once, when no message can
  still count for it; messages arriving after the close are dropped.

A repeated message is removed however far apart its deliveries are, so the ids'
state grows with the number of transactions. It lives in RocksDB unless the session
chose another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake.operators.cleaning import clean_transactions
from creditlake.operators.expected_views import TX, with_views
from creditlake.plans.storage import read_if_present
from creditlake.sources.feeds import TRANSACTION_FEED_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Counting the keys in a store costs a lookup with every write; only a progress metric needs it.
COUNT_KEYS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# A day stays open for messages received before 00:00 UTC this many days later.
GRACE_DAYS = 4

TOTAL_TYPE = "decimal(28,2)"

INGESTED_SCHEMA = (
    "transaction_id bigint, credit_card_no string, cust_ssn bigint, branch_code bigint, transaction_type string, "
    "transaction_value decimal(18,2), year bigint, month bigint, day bigint, timeid string, transaction_date date, "
    "received_at timestamp"
)


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) unless the session set a store."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    if spark.conf.get(COUNT_KEYS_CONF, None) is None:
        spark.conf.set(COUNT_KEYS_CONF, "false")


def transaction_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder's transaction messages as a stream, cleaned, oldest files first."""
    reader = spark.readStream.schema(TRANSACTION_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return clean_transactions(reader.parquet(landing_dir))


def ingested_stream(spark: SparkSession, ingested_dir: str) -> DataFrame:
    """The table that the ingest job appends to, as a stream: each transaction once.

    All files committed so far are read together, as the files of one ingest batch
    are not in arrival order among themselves.
    """
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(ingested_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# Ingest ---------------------------------------------------------------------

def run_transaction_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Append each transaction once to a Parquet sink; processes what is available, then stops."""
    _prefer_rocksdb(spark)
    once = transaction_stream(spark, landing_dir, files_per_batch).dropDuplicates(["transaction_id"])
    query = (
        once.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The ingest sink as committed (files of unfinished batches are ignored)."""
    return spark.read.parquet(sink_dir)


# Running totals through a change log ----------------------------------------

def _change_log_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def _latest_changes(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """Current rows of a change log: per key, the row of the highest batch id.

    A batch has one row per key, so the columns can be picked one by one, which needs no sorting of the log.
    """
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def _run_running_totals(spark: SparkSession, ingested_dir: str, log_dir: str, checkpoint_dir: str,
                        keys: list[str]) -> StreamingQuery:
    _prefer_rocksdb(spark)
    totals = (
        ingested_stream(spark, ingested_dir).dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.coalesce(F.sum("transaction_value"), F.lit(0)).cast(TOTAL_TYPE).alias("transaction_total"),
        )
    )
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_change_log_writer(log_dir))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


BRANCH_KEYS = ["branch_code"]
CARD_MONTH_KEYS = ["credit_card_no", "year", "month"]


def run_branch_totals(spark: SparkSession, ingested_dir: str, log_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running transaction count and exact total per branch code."""
    return _run_running_totals(spark, ingested_dir, log_dir, checkpoint_dir, BRANCH_KEYS)


def read_branch_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    return _latest_changes(spark, log_dir, BRANCH_KEYS)


def run_card_month_totals(spark: SparkSession, ingested_dir: str, log_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running monthly bill totals per card (exact text), year and month."""
    return _run_running_totals(spark, ingested_dir, log_dir, checkpoint_dir, CARD_MONTH_KEYS)


def read_card_month_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    return _latest_changes(spark, log_dir, CARD_MONTH_KEYS)


# Daily totals emitted when a day closes --------------------------------------

def _day_close_micros():
    """00:00 UTC on the day the transaction's date closes, in microseconds since the epoch."""
    return (F.unix_date("transaction_date").cast("bigint") + GRACE_DAYS) * 86400 * 1000000


def _latest_clock(spark: SparkSession, clock_dir: str, before: int) -> tuple[int | None, int | None]:
    """Batch id and arrival clock of the last batch below ``before``; nulls if there is none."""
    clocks = read_if_present(spark, clock_dir, "clock_micros bigint, batch_id bigint")
    if clocks is None:
        return None, None
    last = clocks.where(F.col("batch_id") < before).agg(F.max(F.struct("batch_id", "clock_micros")).alias("c")).first()["c"]
    return (None, None) if last is None else (last["batch_id"], last["clock_micros"])


def _day_closer(sink_dir: str):
    """foreachBatch step: add the batch to the open days and move the closed ones out.

    State between batches is a snapshot of the open days and the arrival clock
    (the latest RECEIVED_AT seen), both stored per batch id. A batch reads the
    snapshot of the batch before it and writes its own, so a replayed batch
    produces the same output again instead of counting twice.
    """
    open_dir, clock_dir, closed_dir = f"{sink_dir}/open", f"{sink_dir}/clock", f"{sink_dir}/closed"

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev, prev_clock = _latest_clock(spark, clock_dir, batch_id)
        prev_open = None
        if prev is not None:
            prev_open = spark.read.parquet(open_dir).where(F.col("batch_id") == prev).drop("batch_id")
        on_time = (
            F.col("transaction_date").isNotNull()
            & F.col("transaction_type").isNotNull()
            & (F.unix_micros("received_at") < _day_close_micros())
        )
        if prev_clock is not None:
            # Days already closed accept nothing more, even from a message out of order.
            on_time = on_time & (_day_close_micros() > F.lit(prev_clock))
        # One pass over the messages gives both the totals and the clock, which late messages move too.
        groups = (
            batch.groupBy("transaction_date", "transaction_type")
            .agg(
                F.max(F.unix_micros("received_at")).alias("seen"),
                F.count_if(on_time).alias("on_time"),
                F.count(F.when(on_time, F.col("transaction_id"))).alias("transaction_count"),
                F.coalesce(F.sum(F.when(on_time, F.col("transaction_value"))), F.lit(0)).cast(TOTAL_TYPE).alias("transaction_total"),
            )
            .checkpoint(eager=True)
        )
        known = [c for c in (prev_clock, groups.agg(F.max("seen")).first()[0]) if c is not None]
        clock = max(known) if known else None
        counted = groups.where("on_time > 0").drop("seen", "on_time")
        days = counted if prev_open is None else prev_open.unionByName(counted)
        merged = days.groupBy("transaction_date", "transaction_type").agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("transaction_total").cast(TOTAL_TYPE).alias("transaction_total"),
        )
        closed = F.lit(clock).isNotNull() & (_day_close_micros() <= F.lit(clock).cast("bigint"))
        merged = merged.checkpoint(eager=True)
        merged.where(closed).write.mode("overwrite").parquet(f"{closed_dir}/batch_id={batch_id}")
        merged.where(~closed).write.mode("overwrite").parquet(f"{open_dir}/batch_id={batch_id}")
        (spark.createDataFrame([(clock,)], "clock_micros bigint")
         .write.mode("overwrite").parquet(f"{clock_dir}/batch_id={batch_id}"))

    return close


def run_daily_type_totals(spark: SparkSession, ingested_dir: str, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Daily totals per exact type; each day is written once, when arrivals pass its close.

    Each batch counts its on-time messages per day and type (a map-side combined
    aggregate, so a hot day and type costs one partial row per partition),
    adds them to the open days and moves out the days the arrival clock has
    passed. Messages received at or after their day's close are dropped.
    """
    messages = ingested_stream(spark, ingested_dir).select(
        "transaction_id", "transaction_date", "transaction_type", "transaction_value", "received_at"
    )
    query = (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_day_closer(sink_dir))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def read_daily_type_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The closed days: one row per (date, type), written when the day closed."""
    return spark.read.parquet(f"{sink_dir}/closed").drop("batch_id")


def read_final_daily_type_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The totals of a feed that has ended: the closed days, and those that were still open at its end."""
    closed = read_daily_type_totals(spark, sink_dir)
    last, _ = _latest_clock(spark, f"{sink_dir}/clock", before=1 << 62)
    still_open = spark.read.parquet(f"{sink_dir}/open").where(F.col("batch_id") == last).drop("batch_id")
    return closed.unionByName(still_open)


# Expected-result SQL (DuckDB, over the whole feed): the final results of the streams.

STREAMED_TRANSACTIONS_SQL = with_views(TX) + "SELECT * FROM tx"

STREAMED_BRANCH_TOTALS_SQL = with_views(TX) + """
SELECT branch_code, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE branch_code IS NOT NULL GROUP BY branch_code"""

STREAMED_CARD_MONTH_TOTALS_SQL = with_views(TX) + """
SELECT credit_card_no, year, month, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx WHERE credit_card_no IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY credit_card_no, year, month"""

STREAMED_DAILY_TYPE_TOTALS_SQL = with_views(TX) + f"""
SELECT transaction_date, transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(coalesce(sum(transaction_value), 0) AS DECIMAL(28,2)) AS transaction_total
FROM tx
WHERE transaction_date IS NOT NULL AND transaction_type IS NOT NULL
  AND received_at < CAST(transaction_date AS TIMESTAMP) + INTERVAL {GRACE_DAYS} DAY
GROUP BY transaction_date, transaction_type"""
