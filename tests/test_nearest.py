"""Nearest known values against a comparison with every known value, and the quarantine of invalid inputs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from creditlake.operators.nearest import _remainders, unknown_values
from creditlake.plans.quarantine import quarantine_invalid_inputs
from creditlake.plans.storage import read_table, run_folder


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row, last = [i], row
        for j, b in enumerate(other, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("start,most", [(8, 2), (6, 3), (16, 1)])
def test_equals_comparison_with_every_value(spark, start, most):
    """Short, long, empty and accented texts, with values that begin alike."""
    rng = random.Random(start)
    known = ["", "é", "Köln", "Albany", "Albany Park", "North " * 8 + "End"] + ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(60)]
    checked = [None, "", "Koln", "Albny", "albany", "Albany  Park", "North " * 8 + "Ends", "x" * 40] + ["".join(rng.choices("abcé", k=rng.randint(0, 12))) for _ in range(80)]
    checked += checked[:20]
    found = unknown_values(spark.createDataFrame([(v,) for v in checked], "city string"), "city",
                           spark.createDataFrame([(v,) for v in [*known, known[0], None]], "name string"), "name", most, start)
    expected = set()
    for value in set(checked) - {None} - set(known):
        distances = {name: edits(value, name) for name in known}
        least = min(distances.values())
        near = sorted(name for name, d in distances.items() if d == least) if least <= most else []
        expected.add((value, checked.count(value), least if near else None, len(near), near[0] if near else None))
    assert {tuple(row) for row in found.collect()} == expected


def test_remainders_are_not_broadcast(spark):
    """A text has hundreds, which is more than a driver can hold for a large table."""
    known = spark.range(200).selectExpr("cast(id * 1000003 as string) AS known")
    found = unknown_values(known.selectExpr("concat(known, '-') AS value"), "value", known, "known")
    assert found.where("distance = 1").count() == 200
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "SortMergeJoin [remainder" in final


def test_texts_are_listed_after_they_are_sent(spark):
    """Each text is sent once for all remainders that have every second character in common, not once for each."""
    known = spark.range(200).selectExpr("cast(id * 1000003 as string) AS known")
    found = unknown_values(known.selectExpr("concat(known, '-') AS value"), "value", known, "known")
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "hashpartitioning(remainder" not in final
    assert final.count("Exchange shufflepartitionidpassthrough") == 2


def test_each_remainder_is_listed_once_and_in_one_partition(spark):
    texts = ["", "a", "aaaa", "abab", "abcabc", "aabbccdd", "ébéb", "abcdefgh", "abcdefgh and more"]
    rows = _remainders(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 6, 2, 5).withColumn("at", F.spark_partition_id()).collect()
    for text in texts:
        left = {"".join(kept) for kept in combinations(text[:6].ljust(6, "\0"), 4)}
        listed = [row.remainder for row in rows if row.text == text]
        assert len(listed) == len(set(listed)) == len(left)
    assert len({(row.remainder, row.at) for row in rows}) == len({row.remainder for row in rows})


def test_rows_that_break_rules_are_set_apart(spark):
    rows = [(1, "02374", 12, "2024-2-29"), (2, "2374", 13, "2023-02-29"), (3, "02374 ", 1, "2024-02-29 "), (4, None, None, None), (4, None, None, None)]
    tables = {"homes": spark.createDataFrame(rows, "id long, zip string, month long, day string"), "good": spark.createDataFrame([("12345",)], "zip string")}
    rules = [("homes", "zip", "zip"), ("homes", "month", "month"), ("homes", "day", "date"), ("good", "zip", "zip")]
    root = run_folder(spark, "quarantine_test")
    for _ in range(2):  # a repeated load replaces the tables
        load = quarantine_invalid_inputs(spark, tables, rules, "quarantine_test", run_folder(spark, "quarantine_test"))
    assert load.broken == {("homes", "zip", "zip"): 4, ("homes", "month", "month"): 3, ("homes", "day", "date"): 4, ("good", "zip", "zip"): 0}
    assert {tuple(row)[1:] for row in load.offending.collect()} == {
        ("zip", "zip", "2374", 1), ("zip", "zip", "02374 ", 1), ("zip", "zip", None, 2), ("month", "month", "13", 1), ("month", "month", None, 2),
        ("day", "date", "2023-02-29", 1), ("day", "date", "2024-02-29 ", 1), ("day", "date", None, 2),
    }
    assert [tuple(row) for row in read_table(spark, "quarantine_test.homes_accepted").collect()] == [rows[0]]
    apart = read_table(spark, "quarantine_test.homes_quarantine").collect()
    assert {row["id"]: [broken["rule"] for broken in row["broken_rules"]] for row in apart} == {2: ["zip", "month", "date"], 3: ["zip", "date"], 4: ["zip", "month", "date"]}
    assert read_table(spark, "quarantine_test.good_accepted").count() == 1 and read_table(spark, "quarantine_test.good_quarantine").count() == 0
    for wrong in [("homes", "zip", "colour"), ("homes", "colour", "zip"), ("cars", "zip", "zip")]:
        with pytest.raises(ValueError):
            quarantine_invalid_inputs(spark, tables, [wrong], "quarantine_test", root)
