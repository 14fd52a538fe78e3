"""The corpus pipeline on a table without rows and on stored documents, and what each stage leaves."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from creditlake.llm import queries

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with the vocabulary")


@pytest.fixture
def empty(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_languages_without_documents(spark, empty):
    assert queries.document_languages(spark, empty).count() == 0


@needs_vocabulary
def test_pipeline_without_documents(spark, empty):
    assert corpus_pipeline.run(spark, empty).columns == ["doc_id", "ids", "decoded", "position", "turn"]


@needs_vocabulary
def test_pipeline_on_documents(spark, tables):
    """Copies go and most documents stay, each once, with its tokens and a place of its own."""
    docs = spark.read.parquet(f"{tables['sf0.001']}/documents.parquet").select("doc_id")
    kept = corpus_pipeline.run(spark, tables["sf0.001"]).join(docs, "doc_id").collect()
    assert 0.5 * docs.count() < len(kept) == len({row["doc_id"] for row in kept}) < docs.count()
    assert all(len(row["ids"]) % 4 == 0 and bool(row["ids"]) == bool(row["decoded"]) for row in kept)
    places = [(row["position"], row["turn"], row["doc_id"]) for row in kept]
    assert len(set(places)) == len(places) and None not in {place[0] for place in places}
