"""Small tables worked out on the driver, made into DataFrames inside the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows``, which travel as one JSON literal in the plan."""
    names = [field.split()[0] for field in schema.split(",")]
    fields = ", ".join(f"{name}: {kind}" for name, kind in (field.split() for field in schema.split(",")))
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{fields}>>")))
