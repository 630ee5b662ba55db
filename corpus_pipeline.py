"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.llm import exact_copies, jobs, near_copies, packing, privacy, quality
from tagwise.llm.documents import read_documents
from tagwise.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and badly written documents."""
    return quality.keep_good_documents(docs, jobs.trusted_ids(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return near_copies.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data, and words that disclose it, out of the texts."""
    return privacy.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
