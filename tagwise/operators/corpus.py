"""The tagged corpus the topic model sees: per-user posts, sizes, vocabulary.

The vocabulary numbers distinct tags densely from 0 in order of their first
occurrence (occurrences ordered by user_id, post_id, position). Numbering is
distributed: first occurrences are range-partitioned by their sort key,
sorted within each partition, numbered locally, and shifted by the sizes of
the partitions before them. Only one count per partition reaches the driver;
no task ever sorts the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import hashtags
from tagwise.session import materialize

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def tagged_posts(posts: DataFrame) -> DataFrame:
    """(post_id, user_id, tags) of posts with at least one hashtag."""
    return posts.select("post_id", "user_id", hashtags("text").alias("tags")).where(
        F.size("tags") > 0
    )


def tag_occurrences(tagged: DataFrame) -> DataFrame:
    """(post_id, user_id, position, tag): one row per tag occurrence."""
    return tagged.select(
        "post_id", "user_id", F.posexplode("tags").alias("position", "tag")
    ).withColumn("position", F.col("position").cast("int"))


def group_user_tags(tagged: DataFrame) -> DataFrame:
    """One row per user: posts = (post_id, tags) of the user's tagged posts
    in post_id order."""
    return tagged.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("post_id", "tags"))).alias("posts")
    )


def corpus_stats(tagged: DataFrame) -> DataFrame:
    """One row: users, tagged_posts, tag_tokens, distinct_tags and
    max_user_posts. Per-user and per-tag partial counts are unioned and
    finished by one global aggregate."""
    per_user = tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("tags")).alias("tokens")
    ).select(F.lit("user").alias("kind"), "n", "tokens")
    per_tag = (
        tagged.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("tag").alias("kind"), "n", F.lit(0).cast("long").alias("tokens"))
    )
    both = per_user.unionByName(per_tag)
    is_user = F.col("kind") == "user"
    return both.agg(
        F.count_if(is_user).alias("users"),
        F.coalesce(F.sum(F.when(is_user, F.col("n"))), F.lit(0)).cast("long").alias("tagged_posts"),
        F.coalesce(F.sum(F.when(is_user, F.col("tokens"))), F.lit(0)).cast("long").alias("tag_tokens"),
        F.count_if(~is_user).alias("distinct_tags"),
        F.coalesce(F.max(F.when(is_user, F.col("n"))), F.lit(0)).cast("long").alias("max_user_posts"),
    )


def build_vocabulary(occurrences: DataFrame, partitions: int | None = None) -> DataFrame:
    """(tag, word_id): distinct tags numbered 0.. by first occurrence."""
    spark = occurrences.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = occurrences.groupBy("tag").agg(
        F.min(F.struct("user_id", "post_id", "position")).alias("first")
    )
    ranged = (
        firsts.repartitionByRange(n, "first")
        .sortWithinPartitions("first")
        .withColumn("_m", F.monotonically_increasing_id())
        .select(
            "tag",
            F.shiftright("_m", _ROW_BITS).alias("_part"),
            F.col("_m").bitwiseAND(F.lit(_ROW_MASK)).alias("_local"),
        )
    )
    # Materialize once: range bounds come from a sample of the input, so the
    # local numbers and the partition sizes must come from the same copy.
    ranged, _ = materialize(ranged, "tag-vocabulary")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["_size"]
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    return ranged.join(F.broadcast(offset_df), "_part", "inner").select(
        "tag", (F.col("_offset") + F.col("_local")).alias("word_id")
    )


def encode_tags(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(post_id, user_id, position, word_id) for every tag occurrence."""
    return occurrences.join(vocabulary, "tag", "inner").select(
        "post_id", "user_id", "position", "word_id"
    )


def decode_tags(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Back from word ids to tags: (post_id, user_id, position, tag)."""
    return encoded.join(vocabulary, "word_id", "inner").select(
        "post_id", "user_id", "position", "tag"
    )
