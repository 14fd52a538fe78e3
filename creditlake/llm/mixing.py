"""Interleave sources so that every stretch of the stream holds them in their target weights.

Each source is cut into blocks of equal text size. Time is counted so that a source of
weight ``w`` has ``w`` blocks to send in each unit: block ``k`` has the window from
``k / w`` to ``(k + 1) / w``. Sources of equal weight share these windows, so they take
turns: each window is cut evenly among those that still have a block for it. A
block is released when its part begins and due in the middle of it, and the stream holds
the blocks in the order of these deadlines.

With up to three different weights, each source stays within one block of its target at
every place. Each further different weight adds half the source's share of the stream to this
bound, however many sources there are. When a source ends, the others share its places in
proportion to their weights.

All work is done with DataFrame functions, and no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from creditlake.llm.columns import free_name
from creditlake.llm.running import in_slices, with_running_totals

BLOCK_BYTES = 64_000
#: Columns by which the rows of the stream are sorted; equal places differ in doc_id.
PLACE = ("position", "turn", "doc_id")


def _weight(weights: Mapping[str | None, int], default_weight: int) -> Column:
    """The weight of a row's source."""
    own = F.lit(default_weight)
    for source, weight in weights.items():
        own = F.when(F.col("source").eqNullSafe(F.lit(source)), weight).otherwise(own)
    return own


def block_places(blocks: DataFrame) -> DataFrame:
    """Put blocks (owner, weight, block; each once) in order: adds release, deadline and position, which counts from 0."""
    order = ["owner"]
    rounds = in_slices(blocks.withColumn("round", F.struct("block", "weight")), "round", *order)
    ranked = with_running_totals(rounds, "round", order, {"nth": F.lit(1)})
    sharing = rounds.groupBy("round").agg(F.count("*").alias("sharing"))
    time = lambda part: (F.col("block") + (F.col("nth") - part) / F.col("sharing")) / F.col("weight")
    due = ranked.join(sharing, "round").select(
        "owner", "weight", "block", time(1.0).alias("release"), time(0.5).alias("deadline"), F.lit(0).alias("stream")
    )
    order = ["deadline", "owner"]
    stream = with_running_totals(in_slices(due, "stream", *order), "stream", order, {"place": F.lit(1)})
    return stream.select("owner", "weight", "block", "release", "deadline", (F.col("place") - 1).alias("position"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    default_weight: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The place of every row of ``docs`` (doc_id, source, text; others are ignored) in the mixed stream.

    Returns doc_id, source, weight, block (number within the source), position (of the
    block in the stream), release and deadline (of the block, in units of time), and turn, a
    number by which the rows of a block are ordered. Sorting by ``position, turn, doc_id``
    gives the stream. Within a source the order is random but the same on every run.
    No row is dropped or repeated.

    A text stands in the block that holds its last byte. So what a source has sent up to a place
    is the size of its blocks up to there, less the begun part of one text at most, also if
    texts are longer than a block.

    A source without a weight gets ``default_weight``; null is a source of its own. Null
    and empty texts take no room but have a place. Repeated rows have a place each. An
    empty table gives an empty result.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("owner"),  # never null, so that it can be joined on
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.lit("order"), F.col("doc_id")).alias("turn"),
    )
    order = ["turn", "doc_id", "bytes"]
    sent = with_running_totals(in_slices(rows, "owner", *order), "owner", order, {"upto": F.col("bytes")})
    last = F.greatest(F.lit(0), F.ceil(F.col("upto") / block_bytes) - 1)
    placed = sent.withColumn("block", last).withColumn("weight", _weight(weights or {}, default_weight))
    first = F.least("block", F.floor((F.col("upto") - F.col("bytes")) / block_bytes))
    blocks = placed.select("owner", "weight", F.explode(F.sequence(first, "block")).alias("block")).distinct()
    places = block_places(blocks).drop("weight")
    return placed.join(places, ["owner", "block"]).select(
        "doc_id", "source", "weight", "block", "position", "release", "deadline", "turn"
    )


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, int] | None = None, default_weight: int = 1) -> DataFrame:
    """The rows of ``docs`` with all their columns, sorted into the mixed stream across partitions and files."""
    return _sorted_stream(docs, weights, default_weight)[0].select(*docs.columns)


def placed_documents(docs: DataFrame, weights: Mapping[str | None, int] | None = None, default_weight: int = 1) -> DataFrame:
    """The rows of ``mixed_documents`` with ``position`` and ``turn``, which replace columns of these names.

    Files are not read back in the order they were written in; sorting by ``PLACE`` restores the stream.
    """
    mixed, place = _sorted_stream(docs, weights, default_weight)
    others = [c for c in docs.columns if c.lower() not in PLACE[:2]]
    return mixed.select(*others, f"{place}.position", f"{place}.turn")


def _sorted_stream(docs: DataFrame, weights: Mapping[str | None, int] | None, default_weight: int) -> tuple[DataFrame, str]:
    """``docs`` in the order of the stream with one more column, the place of each row, and that column's name."""
    place = free_name(docs, "place")
    first = F.min(F.struct("position", "turn")).alias(place)
    places = mix_sources(docs, weights, default_weight).groupBy("doc_id").agg(first)
    own = docs["doc_id"].cast("long").eqNullSafe(places["doc_id"])
    return docs.join(places, own).select(*[docs[c] for c in docs.columns], place).sort(place), place
