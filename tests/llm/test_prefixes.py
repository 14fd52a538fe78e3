"""The prefix trie against a plain one that writes out every rebuilt conversation."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from creditlake.llm import running
from creditlake.llm.prefixes import conversation_trie
from creditlake.llm.queries import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def trie_of(chats):
    return conversation_trie(chats, F.expr("conv_id - conv_id % 20"), F.expr("crc32(cast(cast(conv_id as string) as binary)) % 4"))


def plain_trie(rows):
    """The same trie from nested loops over rebuilt texts."""
    stored = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(own)] for conv, own in stored.items()}
    members = {}
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt = tuple(turns.get(conv - conv % 20, [])[:head] + own[head:])
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append((conv, len(rebuilt) == depth))
    words = {node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0 for node in members}
    result = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(conv) for conv, ends in sorted(convs) if ends)
        result.append((
            min(convs)[0],
            len(node),
            min(members[node[:-1]])[0] if node else None,
            len(convs),
            len(children),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * words[n] for n in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(result)


def found(trie):
    return sorted(tuple(row) for row in trie.collect())


# Made-up chat turns: shared heads, repeats, ties, nulls, empty and long texts.
CHATS = [
    *[(conv, turn, "user" if turn % 2 == 0 else "assistant", f"say {turn} {conv % 3 if turn > 1 else 0}") for conv in range(20, 47) for turn in range(conv % 6)],
    *[(100, turn, "user", "again") for turn in range(9)],
    (103, 0, "user", "again"), (103, 1, "user", "again"), (103, 1, "user", "other"), (103, 1, None, "other"), (103, None, "system", None),
    (107, None, None, None), (107, None, None, ""), (108, 5, "user", "word " * 50_000),
    (None, 1, "user", "lost"), (-3, 0, "user", "minus"), (161, 0, "user", "a b\x0bc"), (162, 0, "usera", "b"), (163, 0, "user", "ab"),
]


def test_equals_plain_trie(spark):
    chats = spark.createDataFrame(CHATS, SCHEMA).withColumns({"words": F.lit("x"), "position": F.lit("y"), "depth": F.lit(1)})
    plain = [row for row in CHATS if row[0] != -3]
    assert found(trie_of(chats.where("conv_id is null or conv_id >= 0"))) == plain_trie(plain)


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_query_equals_plain_trie(spark, tables, size):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables[size]}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(conversation_prefixes(spark, tables[size])) == plain_trie(rows)


def test_long_conversation_spans_slices(spark, request):
    """One conversation with most of the turns is numbered and summed by several tasks."""
    rows = [(20, turn, "user", f"t{turn}") for turn in range(150)] + [(20 + n, turn, "user", f"t{turn}") for n in range(1, 8) for turn in range(5)]
    chats = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    placed = running.in_slices(chats, "conv_id", "turn")
    assert placed.where("conv_id = 20").select(running.SLICE).distinct().count() > 1
    assert found(trie_of(chats)) == plain_trie(rows)


def test_empty_table(spark):
    trie = trie_of(spark.createDataFrame([], SCHEMA))
    assert trie.count() == 0
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_clashing_fingerprints_are_noticed(spark, monkeypatch):
    """With few different fingerprints, clashes end in a right trie by another base or in an error, never in a wrong trie."""
    from creditlake.llm import prefixes

    monkeypatch.setattr(prefixes, "PRIMES", (19, 29, 31))
    rows = [(20 * n, turn, "user", f"{n} {turn}") for n in range(120) for turn in range(3)]
    try:
        trie = found(trie_of(spark.createDataFrame(rows, SCHEMA)))
    except RuntimeError:
        return
    assert trie == plain_trie(rows)
