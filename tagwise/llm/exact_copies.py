"""Exact duplicates of texts, white space aside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty
from tagwise.llm.groups import join_groups
from tagwise.session import checked_broadcast, materialize

# Hashes of repeated texts are broadcast up to this many (about 10 MB).
BROADCAST_HASHES = 200_000


def without_white_space(text: str | Column = "text") -> Column:
    """The text without spaces and the control characters tab to carriage return."""
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", "")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's bytes."""
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For each document, the group of equal texts it belongs to.

    Texts are equal when they are identical without white space. Documents are
    grouped by a 128-bit hash; the bytes of texts that share a hash are then
    compared, and a hash that stands for different texts is split by their
    SHA-256. In each group the longest original text stays, then the smallest
    ``doc_id`` (a null id comes last).

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. Null and blank texts are equal to the empty text. Rows repeating
    a ``doc_id`` and its text are members of one group and all marked as kept
    if that id stays. Other columns of ``docs`` are ignored.
    """
    plain = without_white_space()
    marks, _ = materialize(
        docs.select(
            "doc_id",
            F.length(text_or_empty()).alias("chars"),
            hash_text(plain).alias("content"),
            F.sha2(plain, 256).alias("text_sha256"),
        ),
        "text-hashes",
    )
    total = marks.count()
    clashes = _clashing_hashes(docs, marks, hash_text)
    if not clashes.isEmpty():
        marks = (
            marks.join(clashes.withColumn("clash", F.lit(True)), "content", "left")
            .withColumn("content", F.when(F.col("clash"), F.unhex("text_sha256")).otherwise(F.col("content")))
            .drop("clash")
        )
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups, _ = materialize(
        marks.groupBy("content")
        .agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "text-groups",
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return join_groups(marks, groups, "content", "group_size", total).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns kept.

    The row that stays is the one that ``find_copies`` names; of rows that also
    repeat its id, one stays.
    """
    plain = without_white_space()
    rows = docs.select(F.struct("*").alias("row"), content_hash(plain).alias("content"), plain.alias("plain"))
    repeated = rows.groupBy("content").count().where("count > 1").select("content")
    repeated = checked_broadcast(materialize(repeated, "repeated-hashes")[0], limit=BROADCAST_HASHES)
    text, doc_id = F.col("row.text"), F.col("row.doc_id")
    order = F.struct(-F.length(text_or_empty(text)), doc_id.isNull(), doc_id)
    copies = rows.join(repeated, "content", "left_semi").groupBy("content", "plain")
    return (
        rows.join(repeated, "content", "left_anti")
        .select("row")
        .union(copies.agg(F.min_by("row", order).alias("row")).select("row"))
        .select("row.*")
    )


def _clashing_hashes(docs: DataFrame, marks: DataFrame, hash_text: Callable[[Column], Column]) -> DataFrame:
    """Hashes shared by texts that differ in their bytes.

    Only texts of repeated hashes are compared. Equal texts fold into one row
    before the shuffle, so a large group of copies costs one text per task.
    """
    repeated, _ = materialize(
        marks.groupBy("content").count().where("count > 1").select("content"), "repeated-hashes"
    )
    plain = without_white_space()
    texts = docs.select(hash_text(plain).alias("content"), plain.alias("plain")).join(
        checked_broadcast(repeated, limit=BROADCAST_HASHES), "content", "left_semi"
    )
    clashes = texts.groupBy("content", "plain").count().groupBy("content").agg(F.count("*").alias("texts"))
    return materialize(clashes.where("texts > 1").select("content"), "clashing-hashes")[0]
