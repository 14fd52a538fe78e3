"""Values so frequent that their rows would be too much for one task, and joins that spread such rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: One row of so many is looked at.
SAMPLED = 64
#: A value is frequent if its rows are over this part of an average task's.
PART_OF_TASK = 4


def frequent_values(rows: DataFrame, column: str, *row_key: str) -> DataFrame:
    """The values of ``column`` that many of ``rows`` share, each once.

    ``row_key`` names columns that tell rows apart; their hashes choose the rows that are looked at, so
    a value near the limit may be missing or listed too soon. There are at most ``PART_OF_TASK`` values
    for each shuffle partition, up to the sample's chance, so the result can be broadcast. ``rows`` are read
    twice and should be stored.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = rows.count() / tasks / PART_OF_TASK / SAMPLED
    some = rows.where(F.pmod(F.xxhash64(F.lit("frequent"), *row_key), F.lit(SAMPLED)) == 0)
    return some.groupBy(column).agg(F.count("*").alias("n")).where(F.col("n") > least).select(column)


def spread_join(rows: DataFrame, table: DataFrame, column: str, frequent: DataFrame) -> DataFrame:
    """``rows`` joined with the rows of ``table`` (one for each value of ``column``); ``frequent`` values are looked up where they are."""
    few = F.broadcast(table.join(F.broadcast(frequent), column))
    rare = rows.join(F.broadcast(frequent), column, "left_anti")
    return rare.join(table, column).unionByName(rows.join(few, column))
