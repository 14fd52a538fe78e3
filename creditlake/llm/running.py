"""Running totals within groups of any size, worked out by many tasks at once.

A window over a group sorts the whole group in one task. Here the rows are put into one
order by (group, position) and cut into slices, one for each partition, so a large group
spans several slices. Totals run within each slice; what the slices before contribute is a
single row for each slice that begins inside a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from creditlake.plans.storage import stored

SLICE = "_slice"


def in_slices(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` stored in slices of the order by ``group`` and ``order``, with the slice's number.

    They are stored, as a second evaluation could place them differently.
    """
    return stored(rows.repartitionByRange(group, *order).withColumn(SLICE, F.spark_partition_id()))


def with_running_totals(rows: DataFrame, group: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add the running sum of each of ``totals`` over a group's rows, each row's own value included.

    ``rows`` comes from ``in_slices`` and ``order`` names the same columns. Rows that agree in
    all of them follow each other in any order.
    """
    place = Window.partitionBy(SLICE, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("*", *[F.sum(value).over(place).alias(name) for name, value in totals.items()])
    slices = rows.groupBy(SLICE, group).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    before = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # Only a slice's first group can have begun in an earlier one, so this has one row for each slice at most.
    carried = slices.select(
        SLICE, group, F.count("*").over(before).alias("_slices"), *[F.sum(name).over(before).alias(f"_{name}") for name in totals]
    ).where("_slices > 0").drop("_slices")
    whole = [(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in totals]
    return running.join(F.broadcast(carried), [SLICE, group], "left").select(*rows.columns, *whole)
