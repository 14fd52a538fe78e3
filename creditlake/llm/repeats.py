"""Find every window of fixed length that also starts earlier in a corpus.

A text is a sequence of elements (bytes or words), and a window is a run of ``size`` of
them. Comparing all windows would move the corpus many times over, so each window is
represented by an *anchor*: the position inside it whose priority is lowest. Equal
windows have equal priorities, so they choose the same position, and one anchor serves
many neighbouring windows.

An anchor has two names. The ``key`` names what all its windows have in common, so
equal windows have equal keys. The ``context`` names everything its own windows cover.
If an earlier anchor has the same key and context, all its windows are repeats. If
all anchors of a key have one context, the first of them has no repeats. What is left
are the first anchors of keys with several contexts, at the borders of repeated
passages: only their windows have to be compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from creditlake.llm.frequent import frequent_values
from creditlake.llm.texts import SpanNames, mix
from creditlake.plans.storage import run_folder, stored

#: ``span`` holds the first window's start, the number of windows after it and whether it is a known copy.
ANCHOR_COLUMNS = "doc_id long, key long, context long, span long"
WIDTH_BITS = 16
NEVER = np.uint64(2**64 - 1)


@dataclass
class Texts:
    """Several texts' elements one after the other, with the place where each text starts."""

    names: np.ndarray
    starts: np.ndarray  # one more than there are texts


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def _windows_of(at: np.ndarray, values: np.ndarray, lowest: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the neighbouring windows in which the position ``at`` is the first with the lowest priority."""
    begins = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    stops = np.append(begins[1:], len(lowest)) - 1
    known, number = np.unique(lowest[begins], return_inverse=True)
    codes = number * len(lowest) + begins
    order = np.argsort(codes)
    wanted = np.searchsorted(known, values) * len(lowest) + np.minimum(at - low, len(lowest) - 1)
    run = order[np.searchsorted(codes[order], wanted, side="right") - 1]
    begin = begins[run]
    again = np.flatnonzero(run[1:] == run[:-1]) + 1
    begin[again] = np.maximum(begin[again], at[again - 1] - low + 1)
    return begin, stops[run]


def anchors(texts: Texts, priority: np.ndarray, size: int, low: int, high: int) -> dict[str, np.ndarray]:
    """The anchors of all windows of ``size`` elements that lie within one text.

    A window's anchor is the element with the lowest ``priority`` among those ``low`` to
    ``high`` places after its start, and the first of equally low ones. Returns for each
    anchor its text, key, context, and its first and last window's start in the text.
    """
    n = len(texts.names)
    if n < size:
        none = np.zeros(0, dtype=np.int64)
        return {"text": none, "key": none, "context": none, "first": none, "last": none}
    width = high - low + 1
    priority = np.maximum(priority, np.uint64(1))  # zero marks windows that run past a text's end
    lowest = _sliding(np.minimum, priority[low:], width)[: n - size + 1]
    text_of = np.repeat(np.arange(len(texts.starts) - 1), np.diff(texts.starts))
    ends = texts.starts[1:][text_of[: len(lowest)]]
    lowest = np.where(np.arange(len(lowest)) + size <= ends, lowest, np.uint64(0))
    # The windows of position p start at p - high to p - low; it is an anchor if it is lowest in any.
    padded = np.concatenate([np.zeros(high, dtype=np.uint64), lowest, np.zeros(size, dtype=np.uint64)])
    at = np.flatnonzero((_sliding(np.maximum, padded, width)[:n] == priority) & (priority != NEVER))
    text = text_of[at]
    start, end = texts.starts[text], texts.starts[text + 1]
    begin, stop = _windows_of(at, priority[at], lowest, low)
    first, last = np.maximum(np.maximum(start, at - high), begin), np.minimum(np.minimum(at - low, end - size), stop)
    own = first <= last
    at, text, start, first, last = at[own], text[own], start[own], first[own], last[own]
    spans = SpanNames(texts.names)
    context = spans.names(first, last + size) + mix((at - first).astype(np.uint64))
    return {
        "text": text,
        "key": spans.names(at - low, at - high + size).view(np.int64),
        "context": context.view(np.int64),
        "first": first - start,
        "last": last - start,
    }


def anchor_rows(found: dict[str, np.ndarray], doc_ids: np.ndarray) -> pa.RecordBatch:
    """Anchors as rows of ``ANCHOR_COLUMNS``.

    All but the first of the anchors that are equal within the batch are known copies.
    They get a key of their own, so that a text that recurs very often does not send all its
    anchors to one task. Rows that repeat a doc_id and its text count as one.
    """
    doc_id = doc_ids[found["text"]]
    order = np.lexsort((found["first"], doc_id, found["context"], found["key"]))
    key, context = found["key"][order], found["context"][order]
    equal = (key[1:] == key[:-1]) & (context[1:] == context[:-1])
    place = np.maximum.accumulate(np.where(np.concatenate([[True], ~equal]), np.arange(len(order)), 0)) if len(order) else order
    copy = (doc_id[order] != doc_id[order][place]) | (found["first"][order] != found["first"][order][place])
    first, last = found["first"][order], found["last"][order]
    own = mix(doc_id[order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + first.astype(np.uint64)).view(np.int64)
    span = (first << (WIDTH_BITS + 1)) | ((last - first) << 1) | copy
    columns = [doc_id[order], np.where(copy, own, key), context, span]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "key", "context", "span"])


def settle_anchors(rows: DataFrame) -> DataFrame:
    """Judge the anchors of a whole corpus: those whose windows all repeat, and those still open.

    Returns doc_id, first, last, key, repeated, and contexts, the number of different contexts of
    the key. Anchors whose windows are all new are left out. The anchors of a key meet in one
    task, but for those of keys that very many texts share.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "anchors")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    known_copy = F.col("span").bitwiseAND(F.lit(1)) == 1
    open_rows = rows.where(~known_copy)
    frequent = stored(frequent_values(open_rows, "key", "doc_id", "span"))
    rare = _judged_by_key(open_rows.join(F.broadcast(frequent), "key", "left_anti"))
    common = _judged_by_context(open_rows.join(F.broadcast(frequent), "key"))
    copies = rows.where(known_copy).withColumns({"repeated": F.lit(True), "contexts": F.lit(0).cast("long")})
    first = F.shiftright("span", WIDTH_BITS + 1)
    last = first + F.shiftright("span", 1).bitwiseAND(F.lit((1 << WIDTH_BITS) - 1))
    judged = rare.unionByName(common).where("repeated or contexts > 1").unionByName(copies)
    result = stored(
        judged.select("doc_id", first.cast("int").alias("first"), last.cast("int").alias("last"), "key", "repeated", "contexts")
    )
    made = spark._jvm.org.apache.hadoop.fs.Path(folder)  # written above and read for the last time; as large as the corpus
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    return result


def _judged_by_key(rows: DataFrame) -> DataFrame:
    """Add repeated and contexts to anchors, with all of a key in one task."""
    place = F.struct("doc_id", "span")
    same = Window.partitionBy("key", "context").orderBy("doc_id", "span")
    return (
        rows.repartition("key")  # serves both windows
        .withColumn("repeated", place > F.first(place).over(same))
        .withColumn("contexts", F.sum(F.when(F.col("repeated"), 0).otherwise(1)).over(Window.partitionBy("key")))
    )


def _judged_by_context(rows: DataFrame) -> DataFrame:
    """Add repeated and contexts to the anchors of a few very frequent keys, whose rows stay spread over many tasks."""
    place = F.struct("doc_id", "span")
    firsts = rows.groupBy("key", "context").agg(F.min(place).alias("earliest"))
    contexts = firsts.groupBy("key").agg(F.count("*").alias("contexts"))
    judged = rows.join(firsts, ["key", "context"]).withColumn("repeated", place > F.col("earliest")).drop("earliest")
    return judged.join(F.broadcast(contexts), "key")


def settle_windows(windows: DataFrame) -> DataFrame:
    """The rows of ``windows`` (doc_id, start, key, name) that have an equal one earlier, as (doc_id, first, last)."""
    place = F.struct("doc_id", "start")
    firsts = windows.groupBy("key", "name").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts.drop("n"), ["key", "name"]).where(place > F.col("earliest"))
    return later.select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))


def with_spans(docs: DataFrame, spans: DataFrame, *columns: str, name: str = "spans") -> DataFrame:
    """``docs`` with the list of each document's spans as column ``name``, null where it has none.

    The length of a text bounds the length of its list. Two such joins to the same ``docs``
    in one plan move its texts only once.
    """
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias(name))
    own = docs["doc_id"].cast("long") == lists["doc_id"]
    return docs.join(lists, own, "left").select(*[docs[c] for c in docs.columns], name)


def with_lists(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The rows whose column ``name`` is not null."""
    for batch in batches:
        yield batch.filter(batch.column(name).is_valid())


def covered(spans: list[dict] | None, size: int, length: int) -> np.ndarray:
    """Which of a text's ``length`` elements lie in a window that starts within one of ``spans``."""
    change = np.zeros(length + 1, dtype=np.int64)
    if spans:
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] + size for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
