"""Helpers for tasks that work on Arrow batches of whole texts.

A *word* is a maximal run of bytes other than space and the control characters
tab to carriage return, which in UTF-8 equals the regular expression
``[^\\x20\\x09-\\x0D]+``. Word and window names are 64-bit hashes that depend only
on the bytes, so equal words get equal names in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1_000_000

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITESPACE)] = True
_BYTE_NAMES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of every text; null counts 0."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; null is the empty text."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SpanNames:
    """Names for spans of a sequence of element names: equal spans have equal names, wherever they start."""

    def __init__(self, elements: np.ndarray):
        n = len(elements)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(elements * powers(_BASE, n), out=self.sums[1:])
        self.shifts = powers(_BASE_INVERSE, n + 1)

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The name of each span of elements ``starts[i]`` to ``ends[i] - 1``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts, in order: where each lies, its text and its name."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        self.text_starts = np.concatenate([[0], np.cumsum(lengths)])
        inside = ~_IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.inside = inside

    def text_of_word(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def names(self) -> np.ndarray:
        """A 64-bit name for each word, equal for equal words."""
        return SpanNames(byte_names(self.data)).names(self.starts, self.ends)


def byte_names(data: np.ndarray) -> np.ndarray:
    """A fixed random name for each byte."""
    return _BYTE_NAMES[data]


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A name for each run of ``size`` consecutive words, by its first word; may run past a text's end."""
    n = len(names) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + names[k : k + n]
    return mix(out)
