"""Corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.llm import (
    exact_copies,
    licenses,
    near_copies,
    packing,
    pieces,
    privacy,
    quality,
    repeated_passages,
    source_divergence,
    token_counts,
    toxicity,
    web_archive,
)
from tagwise.llm.documents import read_documents


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read_documents(spark, folder)).drop("ids")


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one kept."""
    return exact_copies.find_copies(read_documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    return toxicity.score_documents(
        read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.document_token_counts(read_documents(spark, folder))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that people marked as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    return quality.judge_documents(read_documents(spark, folder), trusted_ids(spark, folder))


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in a WARC archive that stores each payload once."""
    return web_archive.archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data and the words that disclose it."""
    return privacy.personal_data_report(read_documents(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of subword pieces."""
    return pieces.encode_documents(read_documents(spark, folder))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_passages.remove_repeats(read_documents(spark, folder))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_copies.group_near_copies(read_documents(spark, folder))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(read_documents(spark, folder))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words."""
    return source_divergence.compare_sources(read_documents(spark, folder))
