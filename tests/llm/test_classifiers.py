"""Language and quality classifiers on held-out and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import language, quality
from creditlake.llm.texts import Words


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables['sf0.01']}/documents.parquet")


@pytest.fixture(scope="module")
def language_model(docs):
    return language.train_language_model(docs.where(~language.held_out(F.col("doc_id"))), max_rows=600)


def test_languages_of_held_out_documents(docs, language_model):
    found = language.identify_languages(docs, language_model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull()).collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert not any(r.rejected for r in rows)


def test_languages_of_odd_texts(spark, language_model):
    texts = [None, "", "  \n", "12 + 3 = ?!", "これは日本語の文章です。", "The house and the garden " * 20_000]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify_languages(rows, language_model).collect()}
    assert [got[k].lang_pred for k in range(4)] == ["und"] * 4
    assert [got[k].rejected for k in range(6)] == [True] * 5 + [False]
    assert got[5].lang_pred == "en" and 0 <= got[4].score < 0.5
    assert language.keep_known_languages(rows, language_model).select("doc_id", "score").collect() == [(5, "x")]
    assert language.identify_languages(rows.limit(0), language_model).count() == 0


def test_numbers_are_no_letters(spark, language_model):
    """Some numbers count as word characters, but a text of them has no language."""
    texts = ["5 ½", "x²", "² ①", "Ⅷ 12", "½" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(rows, language_model).collect()}
    assert [got[k] == "und" for k in range(5)] == [True, False, True, True, True]


@pytest.mark.parametrize("unknown", [["de"], ["es"], ["fr"], ["de", "es", "fr"]])
def test_languages_that_were_not_learned_are_rejected(docs, unknown):
    foreign = F.col("lang").isin(unknown)
    model = language.train_language_model(docs.where(~foreign & ~language.held_out(F.col("doc_id"))), max_rows=600)
    long = docs.where("length(text) >= 100")
    assert language.keep_known_languages(long.where(foreign), model).count() < 0.03 * long.where(foreign).count()
    known = docs.where(~foreign & language.held_out(F.col("doc_id")))
    assert language.keep_known_languages(known, model).count() == known.count()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "5", "en"), (3, "Some text", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language.train_language_model(rows)
        found = language.identify_languages(docs, model).collect()
        assert sorted(found) == [(k, "und", 0.0, True) for k in (1, 2, 3)]
        assert language.keep_known_languages(docs, model).count() == 0


def test_quality_verdicts_of_labelled_documents(spark, docs, tables):
    labels = spark.read.parquet(f"{tables['sf0.01']}/labels.parquet").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    model = quality.train_quality_model(labelled.where("doc_id % 4 != 0"))
    rows = quality.quality_verdicts(labelled, model).join(labels, "doc_id").where("doc_id % 4 = 0 and not base_failed").collect()
    assert len(rows) > 50
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.95


def plain_counts(text):
    """The base counts by their definitions, word by word."""
    white = " \t\n\v\f\r"
    for c in white:
        text = text.replace(c, "\n" if c == "\n" else " ")
    words = text.split("\n")
    words = [w for line in words for w in line.split(" ") if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_base_counts():
    texts = ["", " \n ", "a b c a b c a", "é#ö one\none\n\n one\none", "x x x x", "a|b <c> & d", "one two three four one two three four", "a\x1cb c"]
    data = [t.encode() for t in texts]
    got = quality.base_counts(data, Words(data))
    assert list(zip(*(map(int, got[name]) for name in got))) == [plain_counts(t) for t in texts]


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "word " * 60, 1), (2, None, 0)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs)
    plain = " ".join(f"w{k}" for k in range(60))
    rows = spark.createDataFrame([(1, plain), (2, None), (3, "word " * 60), (3, "word " * 60)], "doc_id long, text string")
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in quality.quality_verdicts(rows, model).collect()) == [
        (1, False, True),
        (2, True, False),
        (3, True, False),
        (3, True, False),
    ]
