"""Repeated strings and passages against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import passages, repeats, suffixes
from creditlake.llm.frequent import frequent_values
from creditlake.llm.suffixes import ShardedWindows, common_prefixes, suffix_array

SCHEMA = "doc_id long, text string"


def removed(texts, size):
    """For each doc_id the kept elements and the number of unbroken removed stretches."""
    seen, out = {}, {}
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - size + 1):
            seen.setdefault(tuple(text[start : start + size]), (doc_id, start))
    for doc_id, text in texts.items():
        gone = [False] * len(text)
        for start in range(len(text) - size + 1):
            if seen[tuple(text[start : start + size])] != (doc_id, start):
                gone[start : start + size] = [True] * size
        stretches = sum(b and not a for a, b in zip([False, *gone], gone))
        out[doc_id] = [x for x, g in zip(text, gone) if not g], stretches
    return out


def made_up_texts(vocabulary, seed, n=60):
    """Texts that copy passages of one another, with some words changed; made up for the test."""
    rng = random.Random(seed)
    pick = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    shared = [pick(rng.randrange(10, 80)) for _ in range(6)]
    texts = []
    for _ in range(n):
        words = pick(rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            words += rng.choice(shared) + pick(rng.randrange(0, 8))
        if texts and rng.random() < 0.3:
            words = [w if rng.random() < 0.98 else rng.choice(vocabulary) for w in rng.choice(texts)]
        texts.append(words)
    return texts + [["same"] * 90, ["same"] * 25 + ["other"] + ["same"] * 30, ["a", "b"] * 50]


@pytest.mark.parametrize("words", [["a", "b"], [f"word{k}" for k in range(300)]])
def test_passages_equal_a_plain_search(spark, words):
    texts = {k: t for k, t in enumerate(made_up_texts(words, 5), 1)}
    rows = [(k, " \n"[k % 2].join(t)) for k, t in texts.items()] + [(0, None), (900, ""), (901, " \n ")]
    got = {r.doc_id: r for r in passages.cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc_id, (kept, _) in removed(texts, 20).items():
        assert bytes(got[doc_id].kept).decode().split() == kept
        assert got[doc_id].n_removed == len(texts[doc_id]) - len(kept)
    assert [got[k].n_words for k in (0, 900, 901)] == [0, 0, 0]


@pytest.mark.parametrize("most_contexts", [0, 2000])
def test_strings_equal_a_plain_search(spark, monkeypatch, most_contexts):
    monkeypatch.setattr(suffixes, "MOST_CONTEXTS", most_contexts)
    texts = {k: "é ".join(t).encode() for k, t in enumerate(made_up_texts(["x", "yy", "the", "\0", "of a"], 7), 1)}
    rows = [(k, t.decode()) for k, t in texts.items()] + [(0, None), (900, "")]
    got = {r.doc_id: r for r in suffixes.cut_repeated_strings(spark.createDataFrame(rows, SCHEMA), 40).collect()}
    assert len(got) == len(rows)
    for doc_id, (kept, stretches) in removed(texts, 40).items():
        assert bytes(got[doc_id].kept) == bytes(kept)
        assert got[doc_id].n_spans == stretches


def test_anchors_of_a_very_frequent_key_are_judged_alike(spark):
    """Both ways of judging agree, and the frequent key is found, be its contexts all different or all equal."""
    mixed = spark.range(40_000).selectExpr(
        "id % 9000 as doc_id",
        "case id % 4 when 0 then -7 when 1 then -8 else id end as key",
        "case id % 4 when 0 then id when 1 then 5 else id % 3 end as context",
        "(id << 17) as span",
    )
    twice = mixed.union(mixed.where("doc_id % 5 = 0").selectExpr("doc_id + 1", "key", "context", "span"))
    assert {-7, -8} <= {r.key for r in frequent_values(twice, "key", "doc_id", "span").collect()}
    plain, spread = (way(twice).select(*twice.columns, "repeated", "contexts") for way in (repeats._judged_by_key, repeats._judged_by_context))
    assert plain.exceptAll(spread).count() == spread.exceptAll(plain).count() == 0


def test_a_line_that_all_texts_share(spark):
    """20,000 texts hold one line between words of their own: all but the first lose it."""
    line = " ".join(f"common{k}" for k in range(25))
    own = lambda side: F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(15)), lambda k: F.concat(F.lit(side), F.xxhash64("id", k))))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own("a"), F.lit(line), own("b")).alias("text"))
    got = passages.cut_repeated_passages(docs)
    assert {(r.first, r.n_removed): r.n for r in got.groupBy((F.col("doc_id") == 0).alias("first"), "n_removed").agg(F.count("*").alias("n")).collect()} == {
        (True, 0): 1, (False, 25): 19_999}


def test_stage_keeps_other_columns_and_drops_emptied_texts(spark):
    """A repeated row is no copy of itself; columns named like helpers are kept."""
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "y"), (3, "new " + text, "z"), (None, text, "n"), (4, None, "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(passages.without_repeated_passages(docs).collect(), key=str)
    assert sorted(map(str, got)) == sorted(
        map(str, [r for r in docs.collect() if r.doc_id in (1, None, 4)] + [type(got[0])(doc_id=3, text="new", spans="z")])
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert passages.cut_repeated_passages(docs).count() == 0
    assert suffixes.cut_repeated_strings(docs).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for alphabet in (b"a", b"ab\0"):
        for n in (1, 7, 8, 9, 300, 700):
            text = bytes(rng.choice(alphabet) for _ in range(n))
            data = np.frombuffer(text, dtype=np.uint8)
            order = suffix_array(data)
            assert list(order) == sorted(range(n), key=lambda i: text[i:])
            shared = common_prefixes(data, order, 50)
            for a, b in zip(order, order[1:]):
                same = next((k for k in range(50) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or not text[b + k : b + k + 1]), 50)
                assert shared[b] == same


def test_a_key_that_goes_on_in_the_next_shard():
    """Windows of later shards are found among those of earlier ones, whichever place comes first."""
    shards = ShardedWindows(4)
    assert shards.repeats([(1, 5, 0, b"abcde"), (2, 7, 10, b"wxyz1")]).tolist() == []
    assert shards.repeats([(2, 8, 3, b"0wxyz"), (2, 6, 0, b"xyz1")]).tolist() in ([[8, 4], [7, 11]], [[7, 11], [8, 4]])
