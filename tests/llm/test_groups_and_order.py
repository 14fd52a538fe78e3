"""Near duplicates, shards, source mixing, fingerprints and licences on rows made for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditlake.llm import components, licenses, merkle, mixing, sharding, simhash
from creditlake.llm.ranges import key_range

ODD = [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "one"), (905, "Two words"), (906, "two  WORDS"), (907, "long text " * 30_000)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = list(ODD)
    for k in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        for copy in range(8):
            words[rng.randrange(400)] = "changed"
            rows.append((k * 10 + copy, " ".join(words)))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    bits = {k: plain_fingerprint(t) for k, t in rows}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == bits
    group = {k: k for k in bits}
    for _ in bits:
        for a in bits:
            group[a] = min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 3)
    assert {k: r.component_id for k, r in got.items()} == group
    assert len(set(group.values())) < len(rows) - 20


def test_first_of_each_group_keeps_all_columns(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in [*ODD, ODD[3]]], "doc_id long, text string, bits string")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [900, 903, 903, 905, 907]
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (119, 118)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 120)}}


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_shards_are_even_and_slots_gapless(spark, slack):
    rows = [(k, "a") for k in range(1000)] + [(5, "a"), (5, "b"), (None, "c"), (None, "c")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, shard string"), 7, slack).collect()
    assert len(placed) == len(rows)
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) <= (len(rows) // 7 + 1) * (1 + slack)
    assert slack or min(map(len, slots.values())) >= len(rows) // 7
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long"), 7).count() == 0


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 10, 0.25).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 11, 0.25).collect()}
    assert sum(before[k] != after[k] for k in before) < 4000 * 0.3


def test_sources_stay_within_one_block_of_their_weights(spark):
    rows = [(k, "big" if k % 3 else ("mid" if k % 2 else None), "x" * 90) for k in range(3000)] + [(9001, "none", None), (9001, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {"big": 3, "mid": 2, None: 2, "none": 1}
    placed = mixing.mix_sources(docs, weights, block_bytes=900).collect()
    assert collections.Counter(r.doc_id for r in placed) == collections.Counter(r[0] for r in rows)
    source_at = {r.position: r.source for r in placed}
    last = collections.Counter()
    for r in placed:
        last[r.source] = max(last[r.source], r.position)
    count = collections.Counter()
    for place in range(8, min(last[s] for s in ("big", "mid", None)) + 1):  # after the first cycle one source has ended
        count[source_at[place]] += 1
        for source in ("big", "mid", None):
            assert abs(count[source] - (place - 7) * weights[source] / 7) < 1.0001


def targets(sizes, weights, places):
    """Blocks that every source should have sent by each of ``places``: all send in proportion to their weights until they end."""
    ends = np.sort(np.unique(sizes / weights))
    sent = np.array([np.minimum(sizes, weights * t).sum() for t in ends])
    return np.interp(places, np.append(0.0, sent), np.append(0.0, ends))


def worst_deviations(placed, sizes, weights):
    """The furthest that each source is ever off its target, ``placed`` being (source, block, position) of every block."""
    source, block, position = placed.T
    after = np.minimum(sizes[source], weights[source] * targets(sizes, weights, position + 1.0))
    before = np.minimum(sizes[source], weights[source] * targets(sizes, weights, position.astype(float)))
    worst = np.zeros(len(sizes))
    np.maximum.at(worst, source, np.maximum(block + 1 - after, before - block))
    return worst


@pytest.mark.parametrize("kinds", [[1], [5, 10], [1, 700, 3], [1, 2, 3, 5, 8, 40]])
def test_many_sources_of_different_size_stay_at_their_weights(spark, kinds):
    """5,000 sources, few of which have the second and later weights; the first of each kind is a large one."""
    sizes = np.array([1 + k * 7 % 31 for k in range(5000)])
    weights = np.full(5000, kinds[0])
    for k, weight in enumerate(kinds[1:]):
        weights[k * 3 : k * 3 + 2], sizes[k * 3] = weight, 30 * weight
    rows = [(f"s{k}", int(w), int(n)) for k, (w, n) in enumerate(zip(weights, sizes))]
    blocks = spark.createDataFrame(rows, "owner string, weight int, n int").select("owner", "weight", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"))
    got = mixing.block_places(blocks).select(F.substring("owner", 2, 9).cast("long").alias("owner"), "block", "position").toPandas().to_numpy(dtype=np.int64)
    assert sorted(got[:, 2]) == list(range(sizes.sum()))
    bound = 1 + max(0, len(kinds) - 3) / 2
    assert worst_deviations(got, sizes, weights).max() < bound


def test_texts_longer_than_a_block_keep_their_source_in_place(spark):
    """What a source has sent up to a block is the size of its blocks, less the begun part of one text at most."""
    rng = random.Random(5)
    lengths = {k: rng.choice([0, 3, 40, 90, 100, 700, 2500]) for k in range(900)}
    rows = [(k, f"s{k % 7}", "x" * n) for k, n in lengths.items()]
    odd = [(7000, None, "y" * 9000), (7000, None, ""), (None, "s9", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, source string, text string")
    placed = mixing.mix_sources(docs, {"s0": 10}, 5, block_bytes=100).collect()
    assert collections.Counter((r.doc_id, r.source) for r in placed) == collections.Counter(r[:2] for r in rows + odd)
    for source in range(7):
        own = sorted((r.block, r.position, lengths[r.doc_id]) for r in placed if r.source == f"s{source}")
        assert [p for _, p, _ in own] == sorted(p for _, p, _ in own)
        for block in {r[0] for r in own}:
            sent = sum(n for b, _, n in own if b <= block)
            assert block * 100 < sent <= (block + 1) * 100


def test_mixed_documents_keep_rows_and_columns(spark):
    rows = [(k, f"s{k % 3}", "text", "x") for k in range(50)] + [(None, None, None, "y"), (None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place string")
    assert sorted(mixing.mixed_documents(docs).collect(), key=str) == sorted(docs.collect(), key=str)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_the_stream_is_restored_from_files(spark, tmp_path):
    rows = [(k, f"s{k % 3}", "x" * 5000, "own") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, turn string")
    mixing.placed_documents(docs).repartition(7).write.parquet(f"{tmp_path}/stream")
    stored = spark.read.parquet(f"{tmp_path}/stream").sort(*mixing.PLACE)
    assert [r.doc_id for r in stored.collect()] == [r.doc_id for r in mixing.mixed_documents(docs).collect()]


def test_long_texts_without_stops_have_many_leaves(spark):
    words = [f"w{k * k % 1009}" for k in range(2000)]
    texts = [" ".join(words), "long text " * 3000, "x" * 9000, "".join(words), "\t".join(words[:120])]
    inserted = " ".join([*words[:1000], "another", *words[1000:]])
    both = [(t, t[: len(t) // 2] + "\nSomething else. " * 30) for t in texts] + [(texts[0], inserted)]
    tree = lambda c: merkle.fingerprint(F.col(c))
    parts = merkle.paragraphs(F.col("a"))
    found = spark.createDataFrame(both, "a string, b string").select("a", parts.alias("parts"), merkle.likeness(tree("a"), tree("b")).alias("near")).collect()
    assert all("".join(r.parts) == r.a and len(r.parts) >= 8 for r in found)
    assert all(r.near > 0 for r in found) and found[-1].near > 0.95


def test_fingerprints_of_edited_and_next_texts(spark):
    sentence = lambda k: f"Sentence number {k} of the text. "
    texts = {k * k: "".join(sentence(k * 1000 + j) for j in range(40)) + "ü\n" * (k % 3) for k in range(30)}
    texts |= {2000: None, 2001: "", 2002: "x", 2003: texts[4], 2004: texts[4] * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for k, following in zip(order, order[1:] + order[:1]):
        own, other = texts[k] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k].n_chars == len(own)
        assert 0 <= got[k].near_edited <= 1
    assert got[4].fingerprint == got[2003].fingerprint != got[9].fingerprint
    assert got[100].near_edited > 0.3 and got[100].near_next < 0.1 and got[100].changed_sections
    assert merkle.compare_with_edits(docs.limit(0)).count() == 0


def test_an_edit_is_located_in_its_section(spark):
    lines = [f"Line {k} says something.\n" for k in range(200)]
    changed = lines[:150] + ["Another line.\n"] + lines[151:]
    both = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string")
    tree = lambda c: merkle.fingerprint(F.col(c))
    row = both.select(merkle.changed_sections(tree("a"), tree("b")).alias("at"), merkle.likeness(tree("a"), tree("b")).alias("near")).first()
    assert 1 <= len(row["at"]) <= 2 and row["near"] == pytest.approx(199 / 200, abs=0.01)


def test_key_ranges_grow_with_the_key_and_hold_few_rows(spark):
    keys = [*range(1000), *range(10**15, 10**15 + 1000), -5, 2**62]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k long")
    rows = df.select("k", key_range(df, "k", 20).alias("r")).orderBy("k").collect()
    numbers = [r.r for r in rows]
    assert numbers == sorted(numbers) and numbers[0] == -1
    assert max(collections.Counter(numbers).values()) <= 100


def test_license_families(spark, tables):
    docs = spark.read.parquet(f"{tables['sf0.001']}/documents.parquet").select("doc_id", "text").where("text not like '%icense%'")
    model = licenses.train_license_model(docs, max_rows=800)
    texts = [
        "First line\nReleased under the MIT License.\nLast line",
        "Licensed under the Apache License, Version 2.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published",
        "He has a license to drive and works for the public.",
        None,
        "",
    ]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in licenses.scan_licenses(rows, model).collect()}
    assert [got[k].families for k in range(6)] == [["mit"], ["apache"], ["gpl"], [], [], []]
    assert got[0].notices[0].paragraph == 1
    found = licenses.scan_licenses(docs, model).where("size(families) > 0").count()
    assert found == 0

    other_wordings = {  # none of them is a training sentence or a known notice
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": "bsd",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation": "gpl",
        "The data files are available under the MIT licence.": "mit",
        "The tool is licensed under the GNU Affero General Public License, version 3.": "agpl",
        "Licensed under the Eclipse Public License 2.0.": "unknown",
        "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "Released under the ISC License.": "unknown",
        "This software is distributed under the terms of the PostgreSQL License.": "unknown",
        "She got her driving license in spring and rents a car.": None,
    }
    rows = spark.createDataFrame([(k, f"First line\n{text}\nLast line") for k, text in enumerate(other_wordings)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in licenses.scan_licenses(rows, model).collect()}
    assert {text: got[k] for k, text in enumerate(other_wordings)} == {text: [f] if f else [] for text, f in other_wordings.items()}

    plain = " ".join(r.text.replace("\n", " ") for r in docs.where("length(text) > 500").orderBy("doc_id").limit(5).collect()).split()
    bare = [w.strip(".!?") for w in plain]
    notices = {"mit": "Released under the MIT License.", "apache": licenses.NOTICES["apache"][1], "bsd": licenses.NOTICES["bsd"][2]}
    lines = [(family, " ".join([*own[:at], text, *own[at:300]])) for family, text in notices.items() for own in (plain, bare) for at in (0, 93, 150, 300)]
    long = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in licenses.scan_licenses(long, model).collect()}
    assert [got[k] for k in range(len(lines))] == [[family] for family, _ in lines]


def test_changed_halves_are_not_broadcast(spark):
    """There are 33 for each half, which is more than a driver can hold for a large corpus."""
    nodes = spark.range(300).select(F.xxhash64("id").alias("bits"))
    links = simhash.near_links(nodes.union(nodes.select(F.col("bits").bitwiseXOR(F.lit(7)))).distinct())
    assert links.count() == 300
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
