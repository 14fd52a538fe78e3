"""Compress vectors to a few bytes: cut each into parts and replace a part by the nearest of 256 codebook entries.

The codebooks are found by rounds of assigning all parts to their nearest entries and moving each
entry to the mean of its parts. Everything is done in whole numbers, so results don't depend on
how rows are spread over tasks.

Most assignments don't change in a round, and bounds show this without measuring all
distances (Drake and Hamerly). Each part keeps its closest entries in order, with a lower bound
on the distance to each, and one bound for all the others. When entries move, bounds shrink by
as much. Only entries whose bound is within the distance to the present entry are measured
again, and all of them only if the outer bound is. How many entries a part keeps adapts to
how many were needed in the last round. Bounds are rounded down, and every case that they or
the rounding of a distance leave open is settled in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from creditlake.plans.storage import stored

SCALE = 1024
LARGEST = 1 << 24
ENTRIES = 256
FEWEST_KEPT, MOST_KEPT = 4, 12
_ROWS = 4096
_STATE = "numbers array<int>, codes binary, near binary, bounds binary, needed binary, error long"


@dataclass
class Codebooks:
    """The entries of each part: one integer array (entry, component) a part."""

    parts: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all components as decimal numbers, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel().tolist()).encode()).hexdigest()


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """The rows of ``df`` as (row, code, error), and the codebooks that the codes refer to.

    ``row`` is a struct of the other columns, ``code`` has one byte for each part, and ``error`` is
    the sum of the parts' squared distances from their entries. A component x counts as
    floor(1024 * x), and beyond 2**24 as that. An entry starts as that part of one of the 256 rows with the
    smallest keys (null last, equal keys by vector); a shorter table has fewer entries. Of entries at equal
    distance the first is taken, and an entry without parts stays.

    Rows without a vector, or with a null or non-finite component in it, are left out, and so are
    vectors of another length than most. Rows that repeat a key are compressed one by one. Without any vector
    the result is empty, and so are the codebooks.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = df.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    length = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size(vector) == (length["n"] if length else 0))
    first = usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(ENTRIES).select(vector).collect()
    cuts = [len(first[0][0]) * part // parts if first else 0 for part in range(parts + 1)]
    numbers = _whole(np.array([row[0] for row in first], dtype=np.float64).reshape(len(first), cuts[-1]))
    books = Codebooks([numbers[:, a:b] for a, b in zip(cuts, cuts[1:])])

    row = F.struct(*[c for c in df.columns if c != vector]).alias("row")
    start = usable.select(row, F.col(vector).cast("array<double>").alias("numbers"))
    schema = StructType([start.schema["row"], *StructType.fromDDL(_STATE).fields])
    if not first:
        return df.sparkSession.createDataFrame([], schema).select("row", F.col("codes").alias("code"), "error"), books
    kept = MOST_KEPT
    state = stored(start.mapInArrow(_first_assignment(books, kept), schema))
    for _ in range(rounds):
        moved, wanted = _means(state, books, cuts, kept)
        state = stored(state.mapInArrow(_next_assignment(books, moved, kept, wanted), schema))
        books, kept = moved, wanted
    return state.select("row", F.col("codes").alias("code"), "error"), books


def _whole(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _means(state: DataFrame, books: Codebooks, cuts: list[int], kept: int) -> tuple[Codebooks, int]:
    """The codebooks with every entry moved to the mean of its parts, and how many of ``kept`` close entries were worth it.

    Each task sends one sum for each component of each entry, so what reaches the driver depends
    on the codebooks' size only.
    """
    sizes = [len(part) for part in books.parts]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((size, b - a + 1), dtype=np.int64) for size, a, b in zip(sizes, cuts, cuts[1:])]
        needed = np.zeros(ENTRIES, dtype=np.int64)
        for batch in _pieces(batches):
            numbers, codes = _numbers(batch, cuts[-1]), _bytes(batch, "codes", np.uint8)
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                order = np.argsort(codes[:, part], kind="stable")
                used, starts = np.unique(codes[order, part], return_index=True)
                if len(used):
                    ones = np.ones((len(order), 1), dtype=np.int64)
                    totals[part][used] += np.add.reduceat(np.hstack([numbers[order, a:b], ones]), starts, axis=0)
            needed += np.bincount(_bytes(batch, "needed", np.uint8).ravel(), minlength=ENTRIES)
        values = np.concatenate([*[total.ravel() for total in totals], needed])
        places = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values[places])], names=["place", "value"])

    summed = state.select("numbers", "codes", "needed").mapInArrow(sums, "place long, value long")
    rows = summed.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    totals = {row["place"]: int(row["value"]) for row in rows}
    moved, place = [], 0
    for part in books.parts:
        entries = part.copy()
        for entry in entries:
            count = totals.get(place + len(entry), 0)
            if count:
                entry[:] = [totals.get(place + i, 0) // count for i in range(len(entry))]
            place += len(entry) + 1
        moved.append(entries)
    needed = np.cumsum([totals.get(place + n, 0) for n in range(ENTRIES)])
    enough = int(np.searchsorted(needed, 0.9 * needed[-1]))
    return Codebooks(moved), min(max(enough, FEWEST_KEPT), kept)


def _numbers(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, length)


def _bytes(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """A column of equally long byte strings as an array with one row for each."""
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, -1)


def _first_assignment(books: Codebooks, kept: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            numbers = _whole(_numbers(batch, sum(part.shape[1] for part in books.parts)))
            yield _state_batch(batch, numbers, [
                _measure_all(points, part, kept) for points, part in _by_part(numbers, books)
            ])

    return assign


def _next_assignment(old: Codebooks, new: Codebooks, kept: int, wanted: int):
    moves = [_rounded_up(np.sqrt(((b - a) ** 2).sum(1))) for a, b in zip(old.parts, new.parts)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            numbers = _numbers(batch, sum(part.shape[1] for part in new.parts)).astype(np.int64)
            codes = _bytes(batch, "codes", np.uint8)
            near = _bytes(batch, "near", np.uint8).reshape(len(codes), len(moves), -1)
            bounds = _bytes(batch, "bounds", np.uint16).reshape(len(codes), len(moves), -1)
            yield _state_batch(batch, numbers, [
                _reassign(points, entries, moves[part], codes[:, part].astype(np.int64), near[:, part].astype(np.int64), bounds[:, part].astype(np.float64), wanted)
                for part, (points, entries) in enumerate(_by_part(numbers, new))
            ])

    return assign


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _by_part(numbers: np.ndarray, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    start = 0
    for entries in books.parts:
        yield numbers[:, start : start + entries.shape[1]], entries
        start += entries.shape[1]


def _rounded_up(distances: np.ndarray) -> np.ndarray:
    return np.ceil(distances * (1 + 1e-12))


def _rounded_down(distances: np.ndarray) -> np.ndarray:
    """Lower bounds as 16-bit numbers; a larger one is stored as the largest, which holds as well."""
    return np.clip(np.floor(distances * (1 - 1e-12)), 0, 65535)


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two integer arrays."""
    return ((points - entries) ** 2).sum(-1)


def _measure_all(points: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, ...]:
    """Each part's nearest entry, the next ``kept`` with their bounds and the outer bound, by all distances.

    Distances come from a matrix product in floating point. Where more than one entry lies within
    its rounding error of the least distance, integers decide.
    """
    x, c = points.astype(np.float64), entries.astype(np.float64)
    lengths = (x**2).sum(1)[:, None] + (c**2).sum(1)
    about = np.maximum(lengths - 2 * x @ c.T, 0)
    error = lengths.max(1) * 2.0**-48
    error[lengths.max(1) < 2.0**51] = 0  # whole numbers of this size are exact
    close = about <= (about.min(1) + 2 * error)[:, None]
    code = about.argmin(1)
    for row in np.flatnonzero((error > 0) & (close.sum(1) > 1)):
        among = np.flatnonzero(close[row])
        code[row] = among[_squared(points[row], entries[among]).argmin()]
    rows = np.arange(len(points))
    about[rows, code] = -1
    closest = np.argpartition(about, min(kept + 1, len(entries) - 1), axis=1)[:, : kept + 2]
    order = np.take_along_axis(closest, np.take_along_axis(about, closest, 1).argsort(1), 1)[:, 1:]
    bounds = _rounded_down(np.sqrt(np.maximum(np.take_along_axis(about, order, 1) - error[:, None], 0)))
    missing = kept + 1 - order.shape[1]  # with few entries there are none beyond some rank
    near = np.pad(order, ((0, 0), (0, missing)))[:, :kept]
    bounds = np.pad(bounds, ((0, 0), (0, missing)), constant_values=65535)
    return code, near, bounds, np.full(len(points), min(kept, len(entries) - 1)), _squared(points, entries[code])


def _reassign(points, entries, moves, code, near, bounds, wanted) -> tuple[np.ndarray, ...]:
    """The same as ``_measure_all`` after entries moved by up to ``moves``, measuring only what the bounds leave open."""
    kept = near.shape[1]
    bounds = np.maximum(bounds - np.hstack([moves[near], np.full((len(near), 1), moves.max())]), 0)
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    error = _squared(points, entries[code])
    needed = (bounds <= np.sqrt(error)[:, None] * (1 + 1e-12)).sum(1)

    for count in np.unique(needed[(needed > 0) & (needed <= kept)]):
        rows = np.flatnonzero(needed == count)
        among = np.hstack([code[rows, None], near[rows, :count]])
        squared = _squared(points[rows, None], entries[among])
        order = np.lexsort((among, squared), axis=1)
        among, squared = np.take_along_axis(among, order, 1), np.take_along_axis(squared, order, 1)
        code[rows], error[rows] = among[:, 0], squared[:, 0]
        near[rows, :count] = among[:, 1:]
        bounds[rows, :count] = _rounded_down(np.sqrt(squared[:, 1:]))
    if wanted < kept:  # what is no longer kept falls under the outer bound
        outer = bounds[:, wanted:].min(1, keepdims=True)
        near, bounds = near[:, :wanted], np.hstack([bounds[:, :wanted], outer])
    all_open = np.flatnonzero(needed > kept)
    if len(all_open):
        fresh = _measure_all(points[all_open], entries, wanted)
        code[all_open], near[all_open], bounds[all_open], _, error[all_open] = fresh
    return code, near, bounds, needed, error


def _state_batch(batch: pa.RecordBatch, numbers: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    code, near, bounds, needed, error = (np.stack([part[k] for part in found], axis=1) for k in range(5))

    def packed(values: np.ndarray, kind: type) -> pa.Array:
        return pa.array([row.tobytes() for row in values.astype(kind)], pa.binary())

    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
    columns = {
        "row": batch.column("row"),
        "numbers": pa.ListArray.from_arrays(offsets, numbers.astype(np.int32).ravel()),
        "codes": packed(code, np.uint8),
        "near": packed(near, np.uint8),
        "bounds": packed(bounds, np.uint16),
        "needed": packed(np.minimum(needed, ENTRIES - 1), np.uint8),
        "error": pa.array(error.sum(1)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
