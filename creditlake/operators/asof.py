"""As-of joins: attach to each row the version of a record that was in force at the row's time.

Comparing every row with every version of its key would multiply them, and a window over each
key would sort a busy key in one task. Here rows and versions are put into one order by
(key, time) that is cut into ranges, one for each partition, so a busy key spans several. Within
a range each row takes the last version before it. Only rows at the start of a range can have
their version in an earlier one; a table with one row for each range brings it to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.plans.storage import stored

_BEGINNING = "timestamp'0001-01-01 00:00:00'"


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, before: Column, since: Column, number: Column,
               columns: list[str]) -> DataFrame:
    """All rows, each with ``columns`` of the last version of its key that began before a time.

    ``key`` names a column of both sides. ``before`` is a timestamp of ``rows``; ``since`` and ``number``
    are the timestamp and the whole number by which ``versions`` follow each other, where a null
    ``since`` counts as the beginning of time. A version that begins exactly at ``before`` is not yet in
    force. Rows whose key or time is null, or that no version precedes, have nulls in the new columns.
    """
    place = ["_key", "_time", "_is_version", "_number"]
    own = rows.withColumn("_before", before)
    timed = own.where(F.col(key).isNotNull() & F.col("_before").isNotNull()).select(
        F.col(key).alias("_key"),
        F.col("_before").alias("_time"),
        F.lit(False).alias("_is_version"),  # so that at equal times the row comes first
        F.xxhash64(*rows.columns).alias("_number"),  # spreads rows of one key and time
        F.struct(*rows.columns).alias("_row"),
    )
    begun = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"),
        F.coalesce(since, F.expr(_BEGINNING)).alias("_time"),
        F.lit(True).alias("_is_version"),
        number.cast("long").alias("_number"),
        F.struct(*columns).alias("_version"),
    )
    together = timed.unionByName(begun, allowMissingColumns=True)
    # Stored, as a second evaluation could cut the ranges differently.
    ranged = stored(together.repartitionByRange(*place).withColumn("_range", F.spark_partition_id()))

    so_far = Window.partitionBy("_range", "_key").orderBy(*place[1:]).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_last", F.last("_version", ignorenulls=True).over(so_far)).where("not _is_version")
    latest = ranged.groupBy("_range", "_key").agg(F.max_by("_version", F.when(F.col("_is_version"), F.struct("_time", "_number"))).alias("_final"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a range can have rows in earlier ones, so this has one row for each range at most.
    carried = latest.select("_range", "_key", F.last("_final", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    found = F.coalesce("_last", "_carried")
    joined = within.join(F.broadcast(carried), ["_range", "_key"], "left").select("_row.*", *[found[c].alias(c) for c in columns])
    untimed = own.where(F.col(key).isNull() | F.col("_before").isNull()).select(*rows.columns)
    return joined.unionByName(untimed, allowMissingColumns=True)
