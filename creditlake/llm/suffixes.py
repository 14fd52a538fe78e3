"""Remove long byte strings that repeat earlier text, found with suffix arrays.

Most windows are settled by their anchors (see ``repeats``). The rest, pieces of text at the
borders of repeated passages, go to shards by what they have in common. Each shard sorts all
suffixes of its pieces: first by eight bytes, then Larsson-Sadakane refinement doubles the
compared length for those that are still tied. Kasai's method gives the common prefix of
neighbours in that order, so equal windows stand together.

A group of pieces may continue from one shard to the next. The windows of its earlier
shards are kept sorted, and those of the next shard are looked up in them by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditlake.llm.columns import free_name
from creditlake.llm.repeats import (
    ANCHOR_COLUMNS,
    Texts,
    anchor_rows,
    anchors,
    covered,
    settle_anchors,
    settle_windows,
    with_lists,
    with_spans,
)
from creditlake.llm.texts import as_bytes, byte_names, mix, slices

WINDOW_BYTES = 100
COMMON_BYTES = 32
SHARD_BYTES = 1_000_000
#: Pieces of a key that recurs in more contexts are compared window by window across the cluster.
MOST_CONTEXTS = 2000
_LANE = 32


def _eight_bytes(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = data.tobytes() + bytes(8)
    return np.ndarray(len(data), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``data`` in sorted order."""
    n = len(data)
    grams = _eight_bytes(data, ">")
    order = np.argsort(grams, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    rank[order] = _group_starts(grams[order])
    tied = _tied(rank[order])
    known = 8
    while len(tied):
        suffix = order[tied]
        here, next_at = rank[suffix], suffix + known
        ahead = np.where(next_at < n, rank[np.minimum(next_at, n - 1)], -suffix - 1)  # where the text ends, the shorter is first
        inner = np.argsort(here * (2 * n + 1) + ahead)
        order[tied] = suffix = suffix[inner]
        rank[suffix] = tied[_group_starts(here[inner], ahead[inner])]
        tied = tied[_tied(rank[suffix])]
        known *= 2
    return order


def _group_starts(*sorted_values: np.ndarray) -> np.ndarray:
    """For each place in a sorted order the first place with the same values."""
    n = len(sorted_values[0])
    new = np.ones(n, dtype=bool)
    new[1:] = np.any([v[1:] != v[:-1] for v in sorted_values], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(n), 0))


def _tied(ranks: np.ndarray) -> np.ndarray:
    """Places in a sorted order whose rank a neighbour shares."""
    equal = ranks[1:] == ranks[:-1]
    return np.flatnonzero(np.concatenate([equal, [False]]) | np.concatenate([[False], equal]))


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix the length, up to ``most``, that it shares with the one before it in sorted order.

    Going through the text, the length falls by one at most from one suffix to the next, so each
    search goes on where the last one ended. Many stretches of text are gone through at once.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    text = np.concatenate([data.astype(np.int16), np.full(most + 1, -1, dtype=np.int16)])
    shared, length = np.zeros(n, dtype=np.int16), np.zeros(-(-n // _LANE), dtype=np.int64)
    for step in range(min(_LANE, n)):
        at = np.arange(step, n, _LANE)
        other = before[at]
        length = np.where(other >= 0, np.maximum(length[: len(at)] - 1, 0), 0)
        growing = np.flatnonzero((other >= 0) & (length < most))
        while len(growing):
            a, b = at[growing] + length[growing], other[growing] + length[growing]
            growing = growing[(text[a] == text[b]) & (a < n) & (b < n)]
            length[growing] += 1
            growing = growing[length[growing] < most]
        shared[at] = length
    return shared


class ShardedWindows:
    """Finds repeated windows in pieces that arrive ordered by key, one shard after the other."""

    def __init__(self, size: int):
        self.size = size
        self.key = None
        self.strings = np.zeros(0, dtype=f"S{size}")
        self.places = np.zeros((0, 2), dtype=np.int64)

    def repeats(self, pieces: list[tuple[int, int, int, bytes]]) -> np.ndarray:
        """Places (doc_id, start) of the repeated windows among ``pieces`` (key, doc_id, first, bytes)."""
        size = self.size
        pieces = self._promising(pieces)
        if not pieces:
            return np.zeros((0, 2), dtype=np.int64)
        data = np.frombuffer(b"".join(p[3] for p in pieces), dtype=np.uint8)
        lengths = np.array([len(p[3]) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), lengths)
        offset = np.arange(len(data)) - (np.cumsum(lengths) - lengths)[piece]
        keys, doc_ids, firsts = (np.array([p[k] for p in pieces])[piece] for k in range(3))
        places = np.stack([doc_ids, firsts + offset], axis=1)

        order = suffix_array(data)
        group = np.cumsum(common_prefixes(data, order, size)[order] < size)
        whole = (offset + size <= lengths[piece])[order]
        order, group = order[whole], group[whole]
        by_place = np.lexsort((places[order, 1], places[order, 0], group))
        order, group = order[by_place], group[by_place]
        starts = _group_starts(group)
        heads = order[np.unique(starts)]
        found = [places[order][np.any(places[order] != places[order[starts]], axis=1)]]

        text_of = lambda at: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[at]).view(f"S{size}")[:, 0]
        if self.key == pieces[0][0]:
            found += self._merge(text_of(heads[keys[heads] == self.key]), places[heads[keys[heads] == self.key]])
        if self.key != pieces[-1][0]:
            self.key = pieces[-1][0]
            own = heads[keys[heads] == self.key]
            strings = text_of(own)
            sort = np.argsort(strings)
            self.strings, self.places = strings[sort], places[own][sort]
        return np.concatenate(found)

    def _promising(self, pieces: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
        """The parts of ``pieces`` whose windows share most of their length with others of the shard.

        It drops text around short common phrases. A key that may go on in another shard keeps all its parts.
        """
        size = self.size
        data = np.frombuffer(b"".join(p[3] for p in pieces), dtype=np.uint8)
        starts = np.cumsum([0, *(len(p[3]) for p in pieces)])
        found = anchors(Texts(byte_names(data), starts), mix(_eight_bytes(data)), size, 0, size // 6)
        _, which, counts = np.unique(found["key"], return_inverse=True, return_counts=True)
        keys = np.array([p[0] for p in pieces])
        at_edge = (keys == keys[0]) | (keys == keys[-1])
        kept = (counts[which] > 1) | at_edge[found["text"]]
        first, last = ((starts[found["text"]] + found[name])[kept] for name in ("first", "last"))
        change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + 1, minlength=len(data) + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        owner = np.searchsorted(starts, edges[::2], side="right") - 1
        parts = []
        for k, begin, end in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            key, doc_id, place, text = pieces[k]
            begin, end = begin - int(starts[k]), end - int(starts[k])
            parts.append((key, doc_id, place + begin, text[begin : end - 1 + size]))
        return parts

    def _merge(self, strings: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """Look new windows up in the sorted ones, add those that are new, and return the later of each equal two."""
        at = np.searchsorted(self.strings, strings)
        known = at < len(self.strings)
        known[known] = self.strings[at[known]] == strings[known]
        old, new = self.places[at[known]], places[known]
        old_first = (old[:, 0] < new[:, 0]) | ((old[:, 0] == new[:, 0]) & (old[:, 1] <= new[:, 1]))
        later = np.where(old_first[:, None], new, old)
        self.places[at[known]] = np.where(old_first[:, None], old, new)
        self.strings = np.concatenate([self.strings, strings[~known]])
        self.places = np.concatenate([self.places, places[~known]])
        sort = np.argsort(self.strings)
        self.strings, self.places = self.strings[sort], self.places[sort]
        return [later[np.any(old != new, axis=1)]]


def repeated_strings(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """Spans (doc_id, first, last) of the starts of all strings of ``size`` bytes that also start earlier."""
    if size <= COMMON_BYTES:
        raise ValueError(f"strings need more than {COMMON_BYTES} bytes")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    name = free_name(docs, "spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = as_bytes(batch.column("text"))
            data = np.frombuffer(b"".join(parts), dtype=np.uint8)
            starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
            found = anchors(Texts(byte_names(data), starts), mix(_eight_bytes(data)), size, 0, size - COMMON_BYTES)
            yield anchor_rows(found, batch.column("doc_id").to_numpy())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(with_lists(batches, name)):
            rows = []
            columns = batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), batch.column(name).to_pylist()
            for doc_id, text, spans in zip(*columns):
                rows += [(doc_id, s["key"], s["first"], s["contexts"], text[s["first"] : s["last"] + size]) for s in spans]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["doc_id", "key", "first", "contexts", "piece"]
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = ShardedWindows(size)
        for batch in slices(batches, "piece", SHARD_BYTES):
            columns = (batch.column(name).to_pylist() for name in ("key", "doc_id", "first", "piece"))
            places = np.unique(shards.repeats(list(zip(*columns))), axis=0)
            new = np.ones(len(places), dtype=bool)
            new[1:] = (places[1:, 0] != places[:-1, 0]) | (places[1:, 1] != places[:-1, 1] + 1)
            last = places[np.append(np.flatnonzero(new)[1:], len(places)) - 1, 1] if len(places) else places[:, 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[new, 0]), pa.array(places[new, 1].astype(np.int32)), pa.array(last.astype(np.int32))],
                ["doc_id", "first", "last"],
            )

    judged = settle_anchors(texts.mapInArrow(find, ANCHOR_COLUMNS))
    unsure = with_spans(docs, judged.where("not repeated"), "first", "last", "key", "contexts", name=name)
    pieces = unsure.mapInArrow(cut, "doc_id long, key long, first int, contexts long, piece binary")
    few = pieces.where(F.col("contexts") <= MOST_CONTEXTS).drop("contexts")
    by_shard = few.repartition("key").sortWithinPartitions("key", "doc_id", "first")
    within = by_shard.mapInArrow(search, "doc_id long, first int, last int")
    offset = F.explode(F.sequence(F.lit(0), F.length("piece") - size))
    many = pieces.where(F.col("contexts") > MOST_CONTEXTS).select("*", offset.alias("offset"))
    windows = many.select(
        "doc_id",
        (F.col("first") + F.col("offset")).alias("start"),
        "key",
        F.expr(f"xxhash64(substring(piece, offset + 1, {size}))").alias("name"),
    )
    return judged.where("repeated").select("doc_id", "first", "last").union(within).union(settle_windows(windows))


def cut_repeated_strings(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """Cut repeated strings out of every text of ``docs`` (doc_id, text; others are ignored).

    A text is taken as its UTF-8 bytes. A byte is removed if it lies in a string of ``size`` bytes that
    also starts earlier: in a text with a smaller doc_id, or before in the same text. Strings
    don't cross texts. Returns n_bytes, n_removed, n_spans (unbroken removed stretches)
    and ``kept``, the other bytes joined. Null counts as empty. Rows that repeat a doc_id
    and its text count as one for the comparison and each have a result; a text
    without doc_id is not compared. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                gone = covered(spans, size, len(text))
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if spans else text
                stretches = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                rows.append((len(text), len(text) - len(kept), stretches, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    marked = with_spans(texts, repeated_strings(texts, size), "first", "last")
    return marked.mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
