"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), reads what the one before kept and returns what goes on. ``run``
writes every stage's result as Parquet, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelens.llm import language, ngram_join, packing, passages, word_tokens
from placelens.llm.queries import SEQUENCE_TOKENS
from placelens.llm.storage import stored
from placelens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text reads as one of the languages that the labelled ones are in."""
    return language.accepted(docs, language.learn(docs))


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.one_of_each(docs)


def repeated_passages_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those that were nothing else go."""
    return passages.deduplicate(docs).where("removed_words = 0 or trim(text) <> ''").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 2048 tokens."""
    return packing.pack(stored(word_tokens.pieces(docs, SEQUENCE_TOKENS)), SEQUENCE_TOKENS)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", near_duplicates_removed),
    ("substring dedup", repeated_passages_removed),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
