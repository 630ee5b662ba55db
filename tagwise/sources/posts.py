"""The post corpus: distinct posts, clean posts with an author, quarantine.

Re-ingested posts repeat their whole row, so one row per ``post_id`` is kept.
The de-duplication hash-partitions the corpus by ``post_id``; later per-post
steps (explode, broadcast lookups, regrouping by post) keep that partitioning
and need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.sources import payloads
from tagwise.sources.tables import read_table

POST_COLUMNS = ["post_id", "user_id", "ts", "lang", "text"]


def distinct_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``post_id``.

    Rows sharing a ``post_id`` are whole-row copies, so de-duplicating the
    projected columns after a hash shuffle on ``post_id`` keeps exactly one of
    them and leaves the result partitioned by ``post_id``."""
    cols = columns or POST_COLUMNS
    if "post_id" not in cols:
        cols = ["post_id", *cols]
    return posts.select(*cols).repartition("post_id").dropDuplicates()


def clean_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``post_id`` among rows with an author (non-null user_id)."""
    return distinct_posts(posts.where(F.col("user_id").isNotNull()), columns)


def quarantined_posts(posts: DataFrame) -> DataFrame:
    """Rows set aside from the clean corpus, with the reason."""
    return (
        posts.where(F.col("user_id").isNull())
        .select("post_id", F.lit("null user_id").alias("reason"))
        .dropDuplicates(["post_id"])
    )


def read_clean_posts(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None
) -> DataFrame:
    return clean_posts(read_table(spark, data_dir, "posts"), columns)


def read_distinct_posts(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None
) -> DataFrame:
    return distinct_posts(read_table(spark, data_dir, "posts"), columns)


def write_clean_posts(
    posts: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the clean corpus and its quarantine as Parquet; return both as
    read back from storage."""
    clean = clean_posts(posts)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined_posts(posts).write.mode("overwrite").parquet(quarantine_path)
    spark = posts.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def merge_stream(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """The clean corpus with the posts of a raw status stream.

    Posts of the corpus stay as they are. Of lines that repeat a status the first
    counts, and posts that a delete notice names are left out, wherever in the
    stream it stands. So the order of lines doesn't matter, and merging the same
    stream again changes nothing. Everything known of a post meets in one shuffle.
    """
    value = F.struct(*POST_COLUMNS[1:])
    known = posts.where("user_id is not null").select(
        "post_id", F.struct(F.lit(1).alias("rank"), F.lit(0).cast("long").alias("line_id"), value.alias("post")).alias("found")
    )
    streamed = payloads.stream_posts(lines).select(
        "post_id", F.struct(F.when(F.col("deleted"), 0).otherwise(2).alias("rank"), "line_id", value.alias("post")).alias("found")
    )
    first = known.unionByName(streamed).groupBy("post_id").agg(F.min("found").alias("found"))
    return first.where("found.rank > 0").select("post_id", "found.post.*")


def project_posts(
    df: DataFrame,
    user_col: str = "user_id",
    text_col: str = "text",
    id_col: str | None = None,
) -> DataFrame:
    """Posts (post_id, user_id, text) from any input with a user and a text
    column, the user id cast to a string.

    Without an id column the id is derived from the content: a 64-bit hash of
    user and text, plus the row's index among identical rows so that two equal
    posts stay two posts. Numbering identical rows groups by the hash, so
    only exact copies share a group."""
    base = df.select(
        F.col(user_col).cast("string").alias("user_id"), F.col(text_col).alias("text"),
        *([F.col(id_col).cast("long").alias("post_id")] if id_col else []),
    )
    if id_col:
        return base.select("post_id", "user_id", "text")
    keyed = base.withColumn("_h", F.xxhash64("user_id", "text"))
    copies = Window.partitionBy("_h", "user_id", "text").orderBy("_h")
    return keyed.select(
        (F.col("_h") + F.row_number().over(copies) - 1).alias("post_id"), "user_id", "text"
    )
