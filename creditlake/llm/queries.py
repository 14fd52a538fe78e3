"""Corpus-preparation queries: each takes the session and a folder of tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from creditlake.llm import bpe, language, licenses, merkle, mixing, passages, prefixes, quality, sharding, simhash, suffixes, vectors, wrappers
from creditlake.plans.storage import stored

SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = {"src0": 10}
OTHER_WEIGHT = 5


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _with_digest(cut: DataFrame) -> DataFrame:
    """Replace the kept bytes by their digest."""
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def tokenizer_definition(spark: SparkSession) -> str:
    """The definition of the production tokenizer, from the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    tokens = bpe.encode_and_decode(_documents(spark, folder), tokenizer_definition(spark))
    return tokens.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = _documents(spark, folder)
    model = language.train_language_model(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the quality verdict of every document, by a model trained on the labelled ones."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").dropDuplicates(["doc_id"])
    model = quality.train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.quality_verdicts(docs, model)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document: 24 shards whose numbers of rows differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, folder).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a stream that holds the sources in their target weights."""
    return mixing.mix_sources(_documents(spark, folder), SOURCE_WEIGHTS, OTHER_WEIGHT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document, compared with an edited form of it and with the next document."""
    return merkle.compare_with_edits(_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families and notices found in every document."""
    docs = _documents(spark, folder)
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages repeated from earlier text, and what remains."""
    return _with_digest(passages.cut_repeated_passages(_documents(spark, folder)))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that belong to long strings repeated from earlier text, and what remains."""
    return _with_digest(suffixes.cut_repeated_strings(_documents(spark, folder)))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the conversations, each begun with the first turns of the first of its twenty."""
    conv_id = F.col("conv_id")
    return prefixes.conversation_trie(
        spark.read.parquet(f"{folder}/conversations.parquet"),
        base=conv_id - conv_id % 20,
        head=F.crc32(conv_id.cast("string").cast("binary")) % 4,
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding, and the error summed over the embeddings with the same label."""
    found, books = vectors.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = found.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
