"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of near copies differ in few bits. To find all pairs within a radius of
three bits without comparing all pairs, a fingerprint is split into two halves: if two
fingerprints differ in three bits at most, they differ in one bit at most in one of the
halves. So the search meets in the middle: each half is sent with all its variants
within half the radius (none or one bit changed), and once unchanged; what meets on a
variant is verified on all bits.

Equal fingerprints are one node throughout, so a group of copies adds no pairs however
large it is, and the number of fingerprints near another one is bounded by the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from creditlake.llm.components import connected_components
from creditlake.llm.frequent import frequent_values, spread_join
from creditlake.llm.texts import as_bytes, slices

SEED = 42
BITS = 64
HALF_BITS = 32
MAX_BITS = 3


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of all shingles."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    seed, digest = SEED, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype=np.uint64, count=len(words) - size + 1)
    return majority_bits(hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    lanes = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
    # Eight byte-sized counters add up in one number, for up to 255 rows at a time.
    parts = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = np.ascontiguousarray(parts).view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def near_links(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints of ``nodes`` (bits) that differ in at most ``MAX_BITS`` bits; a > b."""
    half = lambda bits, h: F.shiftright(bits, HALF_BITS) if h else F.shiftright(F.shiftleft(bits, HALF_BITS), HALF_BITS)
    changes = F.array(F.lit(0), *[F.lit(1 << k) for k in range(HALF_BITS - 1)], F.lit(-(1 << (HALF_BITS - 1)))).cast("array<long>")
    key = lambda bits, values, h: F.struct(F.lit(h).alias("half"), values(half(bits, h)).alias("value"))
    keys = lambda bits, values: F.explode(F.array(*[key(bits, values, h) for h in (0, 1)]))
    plain = nodes.select("bits", keys(F.col("bits"), lambda own: own).alias("key")).select("bits", "key.*")
    varied = nodes.select(
        "bits", keys(F.col("bits"), lambda own: F.transform(changes, lambda change: own.bitwiseXOR(change))).alias("key")
    ).select("bits", "key.half", F.explode("key.value").alias("value"))
    a, b = plain.alias("a"), varied.alias("b")
    met = (F.col("a.half") == F.col("b.half")) & (F.col("a.value") == F.col("b.value"))
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS
    # The planner takes the variants for as few as the nodes, and would send them all to the driver to broadcast them.
    pairs = a.join(b.hint("merge"), met & (F.col("a.bits") != F.col("b.bits")) & close)
    return pairs.select(F.greatest("a.bits", "b.bits").alias("a"), F.least("a.bits", "b.bits").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the smallest
    doc_id that can be reached over links between fingerprints of at most three
    differing bits. A text with fewer words than a shingle is one shingle; null, empty and blank
    texts have fingerprint zero, which is linked like any other. Repeated rows share a
    group and keep a row each. An empty table gives an empty result.
    """
    found = fingerprints(docs, shingle_words).checkpoint()
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(nodes.select("bits")))
    linked = nodes.join(groups, nodes["bits"] == groups["node"])
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = linked.join(firsts, "component").where("component_id < first").select("bits", "component_id")
    own = nodes.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first").alias("component_id"))
    grouped = spread_join(found, own, "bits", frequent_values(found, "bits", "doc_id").checkpoint())
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that come first in their near-duplicate group, with all their columns."""
    groups = near_duplicates(docs, shingle_words)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["dropped_id"], "left_anti")
