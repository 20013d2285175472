"""Turn raw documents into training tokens: judge, deduplicate, decontaminate and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontaminate, exact_dedup, near_dedup, quality, tokens
from shelfcast.llm.tables import read_corpus
from shelfcast.session import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are of low quality or toxic."""
    return quality.drop_rejected(docs, read_corpus(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left, and keep the ids that identify each document."""
    return tokens.corpus_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("decontamination", keep_unseen),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each result is written, so that a failure later on costs no earlier stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_corpus(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, folder), str(number))
        scratch.drop(str(number - 1))
    return docs
