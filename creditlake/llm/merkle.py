"""Document fingerprints as Merkle trees over paragraphs and sections.

The leaves are a text's paragraphs: its lines, and in long lines the sentences, so
that a text written as a single line has a tree too. What is still long is cut after
words whose own hash says so, which works without any stops. Consecutive paragraphs form
sections. A section ends after a paragraph whose own hash says so (one in eight on
average), so an insertion moves no other border. A section's hash covers the hashes
of its paragraphs, and the root covers those of all sections.

Equal roots mean equal texts. Where roots differ, equal section hashes rule out whole
branches, and only the paragraphs of the other sections are compared to locate the
edits or to measure how alike two texts are.

A fingerprint is written as text: the root, then per section its hash and, after a
colon, the hashes of its paragraphs, with blanks between sections. The hashes of sections
and paragraphs are shortened to their first digits. All functions build DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from creditlake.llm.ranges import key_range

SHORT = 8
#: First hex digits of a paragraph's hash that end its section: two of sixteen.
SECTION_ENDS = ("0", "1")
ROWS_PER_RANGE = 2000
#: Characters from which a paragraph is cut further, after one in ``CUT_WORDS`` words on average.
LONG = 200
CUT_WORDS = 8
#: A word with the blanks after it; a longer run of characters counts as several.
WORD = r"\S{1,32}\s{0,32}|\s{1,32}"


def paragraphs(text: Column) -> Column:
    """A text's paragraphs in order, each with the line break or the stop and blank that close it; long ones in parts."""
    cut = lambda part: F.when(F.length(part) > LONG, _parts(part)).otherwise(F.array(part))
    return F.flatten(F.transform(F.split(text, r"(?<=\n)|(?<=[.!?] )"), cut))


def _parts(paragraph: Column) -> Column:
    """A long paragraph cut after words chosen by their hash, or evenly if its few different words give too few cuts."""
    once = lambda value, use: F.transform(F.array(value), use)[0]  # works out a value that is used several times once
    chosen = lambda own: F.array_compact(F.transform(own, lambda w, k: F.when(F.pmod(F.xxhash64(w), F.lit(CUT_WORDS)) == 0, k + 1)))
    even = lambda own: F.sequence(F.lit(CUT_WORDS), F.greatest(F.size(own), F.lit(CUT_WORDS)), F.lit(CUT_WORDS))
    enough = lambda own, ends: F.when(F.size(ends) * 8 * CUT_WORDS < F.size(own), even(own)).otherwise(ends)
    ends = lambda own: once(chosen(own), lambda found: enough(own, found))
    closed = lambda own: F.concat(F.filter(ends(own), lambda end: end < F.size(own)), F.array(F.size(own)))
    start = lambda all_ends, k: F.coalesce(F.get(all_ends, k - 1), F.lit(0))
    part = lambda own, first, end: F.array_join(F.slice(own, first + 1, end - first), "")
    joined = lambda own: once(closed(own), lambda found: F.transform(found, lambda end, k: part(own, start(found, k), end)))
    return once(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), joined)


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text as a string; a null text counts as empty."""
    leaf = lambda part: F.md5(part.cast("binary"))
    ended = lambda digest: F.when(F.substring(digest, 1, 1).isin(*SECTION_ENDS), F.concat(digest, F.lit(" "))).otherwise(digest)
    leaves = F.transform(F.transform(paragraphs(F.coalesce(text, F.lit(""))), leaf), ended)
    hashed = lambda own: F.concat(F.md5(own.cast("binary")), F.lit(":"), own)
    sections = F.transform(F.split(F.rtrim(F.array_join(leaves, "")), " "), hashed)
    return _rooted(F.array_join(sections, " "))


def _rooted(sections: Column) -> Column:
    """Put the root, the hash of all section hashes, before the sections and shorten theirs."""
    tops = F.regexp_replace(sections, ":[0-9a-f]*", "")
    short = F.regexp_replace(sections, f"([0-9a-f]{{{SHORT}}})[0-9a-f]{{{32 - SHORT}}}", "$1")
    return F.concat_ws(" ", F.md5(tops.cast("binary")), short)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints: twice the common paragraphs over all, 0 to 1.

    Sections with equal hashes count as a whole; only the others are looked into.
    Within those, a paragraph that occurs several times counts once.
    """
    sections = lambda tree: F.slice(F.split(tree, " "), 2, 1 << 30)
    leaves = lambda parts: F.array_join(F.transform(parts, lambda s: F.substring(s, SHORT + 2, 1 << 30)), "")
    inner = lambda parts: F.array_distinct(F.regexp_extract_all(leaves(parts), F.lit(f".{{{SHORT}}}"), F.lit(0)))
    equal = F.array_intersect(sections(a), sections(b))
    shared = (F.length(F.array_join(equal, "")) - (SHORT + 1) * F.size(equal)) / SHORT
    left, right = inner(F.array_except(sections(a), sections(b))), inner(F.array_except(sections(b), sections(a)))
    common = 2 * (shared + F.size(F.array_intersect(left, right)))
    return F.when(a == b, 1.0).otherwise(common / (2 * shared + F.size(left) + F.size(right)))


def changed_sections(a: Column, b: Column) -> Column:
    """Where text ``b`` was edited: the numbers, from 0, of its sections that ``a`` does not have."""
    own = F.slice(F.split(b, " "), 2, 1 << 30)
    numbered = F.transform(own, lambda s, k: F.when(~F.array_contains(F.split(a, " "), s), k))
    return F.array_compact(numbered)


def with_next(docs: DataFrame, added: Mapping[str, Column]) -> DataFrame:
    """Add the columns ``added`` to every row, and those of the row after as well as its text, named ``next_...``.

    Rows follow each other by descending doc_id, and after the last comes the first.
    They are grouped into ranges of doc_id, so no task holds them all; the row that
    follows a range is looked up on its own.
    """
    docs = docs.withColumn("range", key_range(docs, "doc_id", ROWS_PER_RANGE))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head"))
    after = F.coalesce(F.lead("head").over(Window.orderBy(F.desc("range"))), F.max("head").over(Window.partitionBy()))
    follow = heads.select(F.col("range").alias("before"), after.alias("doc_id"))  # one short row for each range
    names = ["text", *added]
    outside = docs.join(follow, "doc_id").select("before", "text").withColumns(added)
    outside = outside.withColumnsRenamed({n: f"outer_{n}" for n in names})
    order = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    inside = docs.withColumns(added).withColumns({f"next_{n}": F.lead(n).over(order) for n in names})
    joined = inside.join(outside, F.col("range") == F.col("before"), "left")
    return joined.withColumns({f"next_{n}": F.coalesce(f"next_{n}", f"outer_{n}") for n in names})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text; other columns are ignored) and an edited form of it.

    The edited text has the last half of its characters replaced by as many from the
    start of the next text by descending doc_id. Returns both fingerprints, the edited
    text's digest, how alike the text is to its edited form and to the next text, and the
    edited text's changed sections. Null texts count as empty. doc_ids are expected to be
    filled and unique. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, {"fingerprint": fingerprint(F.col("text"))}).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half)
    edited = pairs.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half)))
    both = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        changed_sections(F.col("fingerprint"), F.col("edited_fingerprint")).alias("changed_sections"),
    )
