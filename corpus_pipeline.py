"""Prepare a document table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns a DataFrame. It is written as Parquet and read again
before the next stage, so a stage can be repeated on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlake.llm import bpe, language, mixing, passages, simhash
from creditlake.llm.queries import OTHER_WEIGHT, SOURCE_WEIGHTS, tokenizer_definition
from creditlake.plans.storage import shared_root


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language the classifier accepts."""
    return language.keep_known_languages(docs, language.train_language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat earlier text out of the documents."""
    return passages.without_repeated_passages(docs)


def mixed_stream(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds the sources in their target weights throughout, and note their places."""
    return mixing.placed_documents(docs, SOURCE_WEIGHTS, OTHER_WEIGHT)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and decode the ids again as a check by eye; sorting by position, turn and doc_id gives the stream."""
    return bpe.encode_and_decode(docs, tokenizer_definition(spark), ["position", "turn"])


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mixing", mixed_stream),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result.

    Each run writes into a new folder under the session's checkpoint folder.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
