"""The prefix trie of conversations that are rebuilt from the head of one and the rest of another.

A training set often repeats the first turns of a conversation with many continuations.
The trie has one node for each distinct sequence of first turns, and tells how many
conversations share it and how many words are saved if it is stored or computed once.

No rebuilt conversation is ever written out. A sequence of turns has a fingerprint, the sum
of each turn's hash times a power of a base, modulo a prime. Such fingerprints can be
composed: that of a head followed by a rest comes from the two by shifting the rest's powers.
So the running fingerprints of the conversations as they are stored give those of all
prefixes of the rebuilt ones by arithmetic alone. Three primes make about 93 bits.

Equality is then verified. Every prefix refers to its last turn by a key made from role and
text; the stored turns show that no key stands for two contents, and every node that its
members agree in their last key. By induction from the root, equal fingerprints mean
equal sequences. Should a check fail, the trie is built anew with other hashes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from creditlake.llm.running import in_slices, with_running_totals
from creditlake.plans.storage import stored

PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_664_525, 69_069, 214_013)
WORD = r"[^\x20\x09-\x0D]+"
IDS_IN_A_BLOCK = 512

_CONTENT = ["content", "content2"]  # a turn's key
_PRINTS = [f"print{k}" for k in range(len(PRIMES))]
_EXPONENT_BYTES = 5


def conversation_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie of the rebuilt conversations, one row for each node.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``base`` and ``head`` are expressions of ``conv_id``: a conversation is
    rebuilt from the first ``head`` turns of conversation ``base`` (all if it has fewer, none if
    there is no such conversation), followed by its own turns after its first ``head``.

    Turns are ordered by ``turn``, null first; turns that share a number by role and text. A null
    role or text counts as empty. Rows without a ``conv_id`` belong to no conversation
    and are left out. An empty table has no nodes.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (for every node of the subtree the words of its last turn, times its
    members but one) and ``ends_sha256`` (digest of the members that end there).
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    for seed, multiplier in enumerate(BASES):
        keyed = turns.withColumns({name: F.xxhash64(F.lit(2 * seed + k), "role", "text") for k, name in enumerate(_CONTENT)})
        alike = (F.min("text") == F.max("text")) & (F.min("role") == F.max("role"))
        if not keyed.groupBy(*_CONTENT).agg(alike.alias("alike")).where("not alike").isEmpty():
            continue
        members = _members(_numbered_turns(keyed), multiplier, base, head)
        nodes = stored(_nodes(members))
        if nodes.where("mixed").isEmpty():
            return _described(nodes, members)
    raise RuntimeError("different turns share their keys, whatever the hash")


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """For each turn its conversation, its position from 0, its key and its words.

    Texts are only moved where turns share a number and the text decides on their order.
    """
    shared = stored(turns.groupBy("conv_id", "turn").count().where("count > 1").select(F.col("conv_id").alias("of"), F.col("turn").alias("at")))
    same = (F.col("conv_id") == F.col("of")) & F.col("turn").eqNullSafe(F.col("at"))
    tied = F.col("of").isNotNull()
    keyed = turns.join(shared, same, "left").select(
        "conv_id",
        "turn",
        F.when(tied, F.col("role")).alias("role"),
        F.when(tied, F.col("text")).alias("text"),
        *_CONTENT,
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    order = ["turn", "role", "text"]
    numbered = with_running_totals(in_slices(keyed, "conv_id", *order), "conv_id", order, {"position": F.lit(1).cast("long")})
    return stored(numbered.drop(*order).withColumn("position", F.col("position") - 1))


def _power(multiplier: int, prime: int, exponent: Column) -> Column:
    """``multiplier ** exponent`` modulo ``prime``: the product of one table entry for each byte of the exponent."""
    result = F.lit(1).cast("long")
    for byte in range(_EXPONENT_BYTES):
        step = pow(multiplier, 256**byte, prime)
        table = F.from_json(F.lit(json.dumps([pow(step, n, prime) for n in range(256)])), "array<long>")
        result = result * table[F.shiftright(exponent, 8 * byte).bitwiseAND(F.lit(255)).cast("int")] % prime
    return result


def _element(k: int) -> Column:
    """A turn's value for the prime number ``k``, never 0."""
    return F.pmod(F.xxhash64(F.lit(k), *_CONTENT), F.lit(PRIMES[k] - 1)) + 1


def _members(turns: DataFrame, multiplier: int, base: Column, head: Column) -> DataFrame:
    """A row for every prefix of every rebuilt conversation, the empty one included: its fingerprint and its last turn."""
    steps = {f"own{k}": _element(k) * _power(multiplier, p, F.col("position")) % p for k, p in enumerate(PRIMES)}
    summed = with_running_totals(turns, "conv_id", ["position"], steps)
    sums = stored(summed.select("*", *[(F.col(f"own{k}") % p).alias(f"sum{k}") for k, p in enumerate(PRIMES)]).drop(*steps))
    rule = sums.groupBy("conv_id").agg(F.count("*").alias("turns")).withColumns({"base": base.cast("long"), "head": head.cast("long")})

    last = [*_CONTENT, "words"]
    wanted = rule.where("head > 0").select(F.col("conv_id").alias("member"), "base", F.explode(F.sequence(F.lit(0).cast("long"), F.col("head") - 1)).alias("at"))
    longest = rule.agg(F.max("head")).first()[0] or 0
    first_turns = sums.where(F.col("position") < longest)
    taken = first_turns.join(wanted, (F.col("conv_id") == F.col("base")) & (F.col("position") == F.col("at"))).select(
        F.col("member").alias("conv_id"), (F.col("at") + 1).alias("depth"), *[F.col(f"sum{k}").alias(name) for k, name in enumerate(_PRINTS)], *last
    )
    heads = taken.groupBy("conv_id").agg(F.max("depth").alias("taken"), *[F.max_by(name, "depth").alias(f"head_{name}") for name in _PRINTS])
    skipped = first_turns.withColumn("head", head.cast("long")).where("position = head - 1").select(
        "conv_id", *[F.col(f"sum{k}").alias(f"skipped{k}") for k in range(len(PRIMES))]
    )
    joints = stored(rule.join(heads, "conv_id", "left").join(skipped, "conv_id", "left").na.fill(0).withColumn(
        "length", F.col("taken") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))
    ))

    def spliced(k: int) -> Column:
        """The head's fingerprint plus that of the own turns so far, moved from their old depth to the new."""
        back = _power(pow(multiplier, -1, PRIMES[k]), PRIMES[k], F.col("head") - F.col("taken"))
        own = F.pmod(F.col(f"sum{k}") - F.col(f"skipped{k}"), F.lit(PRIMES[k]))
        return ((F.col(f"head_{_PRINTS[k]}") + own * back) % PRIMES[k]).alias(_PRINTS[k])

    depth = (F.col("taken") + F.col("position") - F.col("head") + 1).alias("depth")
    rest = sums.join(joints, "conv_id").where("position >= head").select("conv_id", "length", depth, *[spliced(k) for k in range(len(PRIMES))], *last)
    taken = taken.join(joints.select("conv_id", "length"), "conv_id").select(*rest.columns)
    zero = F.lit(0).cast("long")
    empty = joints.select("conv_id", "length", *[zero.alias(name) for name in ("depth", *_PRINTS, *last)])

    def parent(k: int) -> Column:
        last_step = _element(k) * _power(multiplier, PRIMES[k], F.col("depth") - 1) % PRIMES[k]
        return F.pmod(F.col(_PRINTS[k]) - last_step, F.lit(PRIMES[k])).alias(f"of{k}")

    prefixes = rest.unionByName(taken).select("*", *[parent(k) for k in range(len(PRIMES))])
    return stored(prefixes.unionByName(empty, allowMissingColumns=True))


def _nodes(members: DataFrame) -> DataFrame:
    """One row for each prefix; ``mixed`` if its members don't share their last turn."""
    content = F.struct(*_CONTENT)
    return members.groupBy("depth", *_PRINTS).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("words").alias("words"),
        (F.min(content) != F.max(content)).alias("mixed"),
        *[F.min(f"of{k}").alias(f"of{k}") for k in range(len(PRIMES))],
    )


def _described(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes with their parents and the figures of their subtrees.

    A subtree's sums need no walk through the trie. Each node is credited to its smallest
    member, which passes through all nodes above it. So a node's subtree holds what its
    members are credited with at its depth or below; for a member that is not
    the node's smallest that is all it has, as it is smallest only further down.
    """
    key = ["depth", *_PRINTS]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"of{k}").alias(name) for k, name in enumerate(_PRINTS)]).agg(
        F.count("*").alias("n_children")
    )
    counted = nodes.join(children, key, "left").na.fill(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    placed = in_slices(counted, "conv_id", "depth")
    credited = stored(with_running_totals(placed, "conv_id", ["depth"], {"saved_so_far": F.col("saved")}))
    credit = credited.groupBy("conv_id").agg(F.sum("saved").alias("credit"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))

    sums = members.join(credit, "conv_id", "left").groupBy(*key).agg(F.sum("credit").alias("credits"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(name).alias(f"of{k}") for k, name in enumerate(_PRINTS)], F.col("conv_id").alias("parent_conv_id"))
    ends = _digests_of_ends(members.where("depth = length"), key)
    none = hashlib.sha256(b"").hexdigest()
    return (
        credited.join(sums, key).join(ends, key, "left")
        .join(parents, ["depth", *[f"of{k}" for k in range(len(PRIMES))]], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
            (F.coalesce("credits", F.lit(0)) - F.col("saved_so_far") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )


def _digests_of_ends(ends: DataFrame, key: list[str]) -> DataFrame:
    """For each node the SHA-256 of the ids of the members that end there, ascending and joined by commas.

    Ids are first joined in short blocks by many tasks; then the blocks run through the digest in
    order, so no task holds a node's ids at once.
    """
    block = F.floor(F.col("conv_id") / IDS_IN_A_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*key, block).agg(ids.alias("ids"))
    ordered = blocks.repartition(*key).sortWithinPartitions(*key, "block")
    fields = ", ".join(f"{name} long" for name in key)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *place, ids in zip(*[batch.column(name).to_pylist() for name in (*key, "ids")]):
                if place == node:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = place, hashlib.sha256()
                digest.update(ids.encode())
            yield _batch(done)
        if digest:
            yield _batch([(*node, digest.hexdigest())])

    names, kinds = [*key, "ends_sha256"], [*[pa.int64()] * len(key), pa.string()]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return ordered.mapInArrow(digests, f"{fields}, ends_sha256 string")
