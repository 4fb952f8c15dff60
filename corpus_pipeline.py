"""Prepares a corpus for training: from raw documents to pieces.

Each stage works on all that the one before it kept.  Its result is written to the
shared work folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import decontamination, exact_dedup, language_id, near_dedup, piece_encoding
from civiclake.llm.vocabulary import vocabulary_file
from civiclake.session import new_work_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, or in any if none is
    labelled; texts without letters go."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_equal_texts(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their shingles."""
    return near_dedup.drop_near_copies(docs, 80)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their pieces."""
    with open(vocabulary_file("piece_bpe_32k.model"), "rb") as f:
        return piece_encoding.encode(docs, f.read())


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", distinct_texts),
    ("near-duplicate removal", no_near_copies),
    ("benchmark decontamination", no_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
