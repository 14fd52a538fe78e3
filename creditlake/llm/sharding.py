"""Shard assignment on a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many points on a ring of hash values, and a key belongs to the next
point clockwise. A shard takes no more keys than its capacity: what overflows goes
on clockwise to the next shard with room. So no shard is ever over its bound, and
adding a shard moves few keys.

The ring is divided into a fixed number of cells. Keys are first counted per cell, so
the ring's size bounds these counts and the overflow is settled on them alone: each
cell becomes a short list of runs (shard, number of keys). Every key then finds its
shard and its place there from its rank within its cell, without any key passing
through the driver.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from creditlake.llm.small_tables import small_table

RING_CELLS = 1 << 14
POINTS_PER_SHARD = 100


def ring_points(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """The ring's points in clockwise order: (cell, shard). A shard's points don't depend on the others."""
    return sorted(
        (zlib.crc32(f"shard {shard} point {point}".encode()) % RING_CELLS, shard)
        for shard in range(shards)
        for point in range(points_per_shard)
    )


def settle(counts: np.ndarray, points: list[tuple[int, int]], capacity: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Distribute each cell's keys: rows (cell, first rank, end rank, shard, first slot).

    All cells fill the shard of their next point first; then what is left moves on
    clockwise, one point at a time, until it finds room.
    """
    owner = np.searchsorted([cell for cell, _ in points], np.arange(len(counts)))
    left, rank = counts.astype(np.int64), np.zeros(len(counts), dtype=np.int64)
    taken = np.zeros(len(capacity), dtype=np.int64)
    runs = []
    for step in range(len(points)):
        for cell in np.flatnonzero(left):
            shard = points[(owner[cell] + step) % len(points)][1]
            n = int(min(left[cell], capacity[shard] - taken[shard]))
            if n:
                runs.append((int(cell), int(rank[cell]), int(rank[cell]) + n, shard, int(taken[shard])))
                taken[shard] += n
                rank[cell] += n
                left[cell] -= n
    return runs


def assign_shards(
    docs: DataFrame, shards: int, slack: float = 0.0, points_per_shard: int = POINTS_PER_SHARD, key: str = "doc_id"
) -> DataFrame:
    """Give every row of ``docs`` a shard from 0 to ``shards - 1`` and a gapless slot from 0 within it.

    A shard's capacity is its even share of the rows times ``1 + slack``. With no slack
    the capacities add up to the number of rows, so counts differ by one at most.
    Rows with equal keys count as keys of their own, told apart by their other
    columns, and fully equal rows are interchangeable; null keys are spread by those
    columns too. All columns are kept, but ``shard`` and ``slot`` are replaced. An
    empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    spot = F.when(F.col(key).isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64(key))
    rows = docs.select(F.pmod(spot, F.lit(RING_CELLS)).cast("int").alias("cell"), F.struct(*columns).alias("row"))
    counts = np.zeros(RING_CELLS, dtype=np.int64)
    for cell, n in rows.groupBy("cell").count().collect():  # one row for each cell of the ring at most
        counts[cell] = n
    even, more = divmod(int(counts.sum()), shards)
    capacity = np.array([int((even + (shard < more)) * (1 + slack)) for shard in range(shards)])
    runs = small_table(
        docs.sparkSession,
        settle(counts, ring_points(shards, points_per_shard), capacity),
        "cell int, first_rank long, end_rank long, shard int, first_slot long",
    )
    within = Window.partitionBy("cell").orderBy(f"row.{key}", "row")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    own_run = (ranked["cell"] == runs["cell"]) & ranked["rank"].between(runs["first_rank"], runs["end_rank"] - 1)
    return ranked.join(F.broadcast(runs), own_run).select(
        "row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")
    )
