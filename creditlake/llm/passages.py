"""Remove passages of many words that repeat earlier text, found by recompression.

Recompression replaces neighbouring symbols by one new symbol, round after round. Each
symbol is on the left or the right side, as its name decides; a left symbol followed
by a right one is joined. The new name depends only on the two parts, so all tasks
agree on the names without exchanging a dictionary. Equal symbols are on the same side,
so runs of one symbol are never joined and look alike at every place within.

Whether two symbols are joined depends on near neighbours only. So wherever a long
passage recurs, it is made of the same symbols except at its ends. Symbols shared by
several places reveal the repeats; the names of all words around them verify these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditlake.llm.columns import free_name
from creditlake.llm.repeats import (
    ANCHOR_COLUMNS,
    NEVER,
    Texts,
    anchor_rows,
    anchors,
    covered,
    settle_anchors,
    settle_windows,
    with_lists,
    with_spans,
)
from creditlake.llm.texts import SpanNames, Words, as_bytes, mix, slices

WINDOW_WORDS = 20
ROUNDS = 2
#: After two rounds a symbol has four words at most and depends on three more on either side.
LONGEST, REACH = 4, 3


def symbols(words: Words, names: np.ndarray) -> np.ndarray:
    """For each word the name of the top symbol that starts there, or NEVER inside a symbol."""
    text_of, starts, current = words.text_of_word(), np.arange(len(names)), names
    for turn in range(ROUNDS):
        left = (mix(current + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        joined = np.flatnonzero(left[:-1] & ~left[1:] & (text_of[starts[:-1]] == text_of[starts[1:]]))
        current = current.copy()
        current[joined] = mix(current[joined] * np.uint64(3) + current[joined + 1])
        current, starts = np.delete(current, joined + 1), np.delete(starts, joined + 1)
    out = np.full(len(names), NEVER)
    out[starts] = np.minimum(mix(current), NEVER - np.uint64(1))
    return out


def repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Spans (doc_id, first, last) of the starts of all windows of ``size`` words that also start earlier."""
    if size < 2 * REACH + 2 * LONGEST:
        raise ValueError(f"a window needs at least {2 * REACH + 2 * LONGEST} words to hold a whole symbol")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    name = free_name(docs, "spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(as_bytes(batch.column("text")))
            names = words.names()
            found = anchors(Texts(names, words.first), symbols(words, names), size, REACH, size - REACH - LONGEST)
            yield anchor_rows(found, batch.column("doc_id").to_numpy())

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(with_lists(batches, name)):
            words = Words(as_bytes(batch.column("text")))
            spans = SpanNames(words.names())
            doc_ids, lists = batch.column("doc_id").cast(pa.int64()).to_numpy(), batch.column(name)
            per_text = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            first, last, key = (flat.field(name).to_numpy() for name in ("first", "last", "key"))
            text = np.repeat(np.arange(len(per_text)), per_text)
            count = last - first + 1
            start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = words.first[np.repeat(text, count)] + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(doc_ids[text], count)),
                    pa.array(start.astype(np.int32)),
                    pa.array(np.repeat(key, count)),
                    pa.array(spans.names(at, at + size).view(np.int64)),
                ],
                ["doc_id", "start", "key", "name"],
            )

    judged = settle_anchors(texts.mapInArrow(find, ANCHOR_COLUMNS))
    unsure = with_spans(docs, judged.where("not repeated"), "first", "last", "key", name=name)
    windows = unsure.mapInArrow(name_windows, "doc_id long, start int, key long, name long")
    return judged.where("repeated").select("doc_id", "first", "last").union(settle_windows(windows))


def _kept_words(text: bytes, spans: list[dict] | None, size: int) -> tuple[list[bytes], int]:
    words = text.split()
    gone = covered(spans, size, len(words))
    return [word for word, out in zip(words, gone) if not out] if gone.any() else words, len(words)


def cut_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Cut repeated passages out of every text of ``docs`` (doc_id, text; others are ignored).

    A word is removed if it lies in a window of ``size`` words whose sequence also starts
    earlier: in a text with a smaller doc_id, or before in the same text. Returns n_words,
    n_removed, ``kept``, the kept words joined by one space in UTF-8. Null, empty and
    blank texts have no words. Rows that repeat a doc_id and its text count as one for the
    comparison and each have a result; a text without doc_id is not compared. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                kept, n = _kept_words(text, spans, size)
                rows.append((n, n - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept"]
            )

    marked = with_spans(texts, repeated_passages(texts, size), "first", "last")
    return marked.mapInArrow(report, "doc_id long, n_words long, n_removed long, kept binary")


def without_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, and all other columns as they are.

    A text without repeats is unchanged. In others the kept words are joined by one
    space. A text of which nothing is left is dropped with its row.
    """
    name = free_name(docs, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column(name).to_pylist()):
                if spans:
                    kept, _ = _kept_words(texts[k].encode(), spans, size)
                    texts[k] = b" ".join(kept).decode() if kept else None
            keep = [text is not None or old is None for text, old in zip(texts, batch.column("text").to_pylist())]
            at = batch.schema.get_field_index("text")
            changed = batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
            yield changed.drop_columns([name]).filter(pa.array(keep))

    return with_spans(docs, repeated_passages(docs, size), "first", "last", name=name).mapInArrow(cut, docs.schema)
