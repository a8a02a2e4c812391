"""The corpus pipeline: stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last keep
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm import exact_duplicates, language_id, near_duplicates, secret_scan, sequence_packing
from lendscope.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter and those whose language stays ambiguous."""
    return language_id.drop_unknown_languages(docs, language_id.learn_from_documents(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document for each distinct text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace the secrets in the texts by a placeholder; every document stays."""
    return secret_scan.redact_secrets(docs, secret_scan.learn_from_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before it wrote."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
