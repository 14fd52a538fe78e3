"""Find the known values nearest to misspelt ones, by the characters that two texts keep when some are deleted.

If two texts are within ``d`` single-character edits, then of their first ``n`` characters (shorter texts
are padded) some ``n - d`` in order are the same. So each text is listed under all that is left
of its start when ``d`` characters are deleted, and only texts that meet under such a remainder are compared. The
number of remainders depends on ``n`` and ``d`` alone, not on the length of the text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.operators.quality import domain_check

START = 16
_PAD = "\x00"


def _ways_to_delete(start: int, deleted: int) -> dict[tuple[int, ...], list[dict[str, list[int]]]]:
    """Every choice of ``deleted`` of the first ``start`` places, under every second place that it keeps.

    ``next_kept`` has, for each deleted place, the next one that is kept; ``start + 1`` is the end.
    """
    ways = defaultdict(list)
    for chosen in combinations(range(1, start + 1), deleted):
        kept = [place for place in range(1, start + 1) if place not in chosen]
        next_kept = [min((k for k in kept if k > place), default=start + 1) for place in chosen]
        ways[tuple(kept[::2])].append({"deleted": chosen, "next_kept": next_kept})
    return ways


def _remainders(texts: DataFrame, name: str, start: int, deleted: int, tasks: int) -> DataFrame:
    """Each text with the hashes of all that is left of its padded start without ``deleted`` characters, each once.

    Equal remainders are in the same partition, ``task``, which depends on every second character of a remainder.
    Many remainders of a text have these in common, so the text is sent once for all of them, and they are listed
    where it arrives.
    """
    ways = _ways_to_delete(start, deleted)
    kept = F.from_json(F.lit(json.dumps(list(ways))), "array<array<int>>")
    choices = F.from_json(F.lit(json.dumps(list(ways.values()))), "array<array<struct<deleted: array<int>, next_kept: array<int>>>>")
    padded = F.rpad(name, start, _PAD)

    def character(place: Column) -> Column:
        return F.get("characters", place - 1)

    ways_of_text = texts.withColumn("characters", F.split(padded, "")).select("*", F.posexplode(kept).alias("way", "kept"))
    half = F.xxhash64(*[character(F.col("kept")[k]) for k in range((start - deleted + 1) // 2)])
    sent = ways_of_text.select(name, "way", F.pmod(half, F.lit(tasks)).cast("int").alias("task")).repartitionById(tasks, "task")

    listed = sent.withColumns({"padded": padded, "characters": F.split(padded, "")}).select("*", F.explode(choices[F.col("way")]).alias("choice"))
    gone, next_kept = F.col("choice.deleted"), F.col("choice.next_kept")
    for k in range(deleted):
        # Of the choices that leave the same, exactly one deletes no character that equals the next one kept.
        listed = listed.where(~character(gone[k]).eqNullSafe(character(next_kept[k])))
    ends = [F.lit(0), *[gone[k] for k in range(deleted)], F.lit(start + 1)]
    pieces = [F.substr("padded", before + 1, after - before - 1) for before, after in pairwise(ends)]
    return listed.select(name, "task", F.xxhash64(F.concat(*pieces)).alias("remainder"))


def unknown_values(checked: DataFrame, column: str, known: DataFrame, known_column: str, max_distance: int = 3,
                   start: int = START) -> DataFrame:
    """Each non-null value of a text column that another table's column lacks, with the nearest known value.

    ``occurrences`` counts the rows with the value. ``distance`` is the smallest number of characters to
    insert, delete or replace to reach a known value, null if above ``max_distance``; ``candidates`` is the number of
    different known values at that distance and ``nearest`` the first of them in code-point order.

    ``start`` is the number of characters by which texts are brought together. A larger one tells apart values that
    begin alike, but a value has (start choose max_distance) remainders.
    """
    if not 1 <= max_distance < start:
        raise ValueError(f"max_distance must be from 1 to {start - 1}, got {max_distance}")
    values = known.select(F.col(known_column).alias("known")).where("known is not null").distinct()
    unknown = domain_check(checked.select(F.col(column).alias("value")).where("value is not null"), "value", values, "known", keep=False)
    counted = unknown.groupBy("value").agg(F.count("*").alias("occurrences"))

    tasks = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def listed(rows: DataFrame, name: str) -> DataFrame:
        # Each text becomes hundreds of rows, so the few texts are dealt out over all tasks first. As most of the rows
        # are made after they are sent, which the planner cannot foresee, they get twice the usual number of partitions.
        return _remainders(rows.select(name).repartition(tasks), name, start, max_distance, 2 * tasks)

    # The planner takes the remainders for as few as the texts, and would send them all to the driver to broadcast them.
    met = listed(counted, "value").join(listed(values, "known").hint("merge"), ["remainder", "task"])
    pairs = met.select("value", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("value", "known", max_distance)).where("distance >= 0")
    at = [F.count_if(F.col("distance") == d) for d in range(1, max_distance + 1)]
    best = near.groupBy("value").agg(F.min(F.struct("distance", "known")).alias("best"), F.array(*at).alias("at"))
    return counted.join(best, "value", "left").select(
        "value",
        "occurrences",
        F.col("best.distance").alias("distance"),
        F.coalesce(F.element_at("at", F.col("best.distance")), F.lit(0)).cast("long").alias("candidates"),
        F.col("best.known").alias("nearest"),
    )


# Expected-result SQL (DuckDB, over the raw feeds), for card numbers, which are plain ASCII.
UNKNOWN_CARDS_SQL = """
WITH known AS (SELECT DISTINCT CREDIT_CARD_NO AS k FROM customer_feed WHERE CREDIT_CARD_NO IS NOT NULL),
v AS (SELECT CREDIT_CARD_NO AS value, count(*) AS occurrences FROM card_transactions
      WHERE CREDIT_CARD_NO NOT IN (SELECT k FROM known) GROUP BY 1),
near AS (SELECT value, k, levenshtein(value, k) AS d FROM v, known WHERE abs(length(value) - length(k)) <= 3 AND levenshtein(value, k) <= 3),
best AS (SELECT value, min(d) AS d FROM near GROUP BY value)
SELECT v.value, v.occurrences, CAST(any_value(b.d) AS INTEGER) AS distance, count(n.k) AS candidates, min(n.k) AS nearest
FROM v LEFT JOIN best b USING (value) LEFT JOIN near n ON n.value = v.value AND n.d = b.d GROUP BY v.value, v.occurrences"""
