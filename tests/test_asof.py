"""As-of joins against a search through all versions, with one key spread over several partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from creditlake.operators.asof import as_of_join

START = dt.datetime(2022, 1, 1)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equals_search_through_versions(spark, many_partitions):
    rng = random.Random(3)
    keys = [1] * 30 + [2, 3, 4, None]  # most rows and versions belong to one key
    rows = [(n, rng.choice(keys), hours(rng.choice([None, *range(200)]))) for n in range(3000)]
    versions = [(key, number, hours(rng.randrange(200)), f"{key}-{number}") for key in (1, 1, 2, 3, None) for number in range(key != 3 and 40 or 1)]
    versions = list({(key, number): (key, number, since, name) for key, number, since, name in versions}.values())
    versions += [(2, 90, None, "first"), (2, 91, None, "second"), (5, 1, hours(0), "unused")]

    def expected(key, before):
        known = [((since or dt.datetime.min, number), name) for of, number, since, name in versions if key is not None and of == key]
        known = [entry for entry in known if before and entry[0][0] < before]
        return max(known)[1] if known else None

    left = spark.createDataFrame(rows, "id long, key long, at timestamp")
    right = spark.createDataFrame(versions, "key long, number int, since timestamp, name string")
    joined = as_of_join(left, right, "key", F.col("at"), F.col("since"), F.col("number"), ["name"])
    assert joined.columns == ["id", "key", "at", "name"]
    found = {row["id"]: row["name"] for row in joined.collect()}
    assert found == {n: expected(key, at) for n, key, at in rows}


def test_without_versions_or_rows(spark):
    left = spark.createDataFrame([(1, 1, hours(0))], "id long, key long, at timestamp")
    right = spark.createDataFrame([], "key long, number int, since timestamp, name string")
    arguments = ("key", F.col("at"), F.col("since"), F.col("number"), ["name"])
    assert [tuple(row) for row in as_of_join(left, right, *arguments).collect()] == [(1, 1, hours(0), None)]
    assert as_of_join(left.where("id > 1"), right, *arguments).count() == 0
