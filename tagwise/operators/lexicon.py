"""Topic tags, the tag context table and the topic lexicon.

``count(t, w)`` is, over posts having both a hashtag and a content word, the
occurrences of tag ``t`` times the occurrences of content word ``w``, summed.
A post's tags and words stay arrays until their pairs are counted, so no task
holds its posts' words in memory; only the count by ``(tag, word)`` shuffles,
after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import hashtags
from tagwise.operators.words import WordResources, post_content_words
from tagwise.session import checked_broadcast
from tagwise.sources.tables import topic_columns


def topic_tags(board: DataFrame) -> DataFrame:
    """Long form of a wide topic board: topic_id (N of ``topicN``),
    tag_rank (pos + 1) and tag, one row per cell."""
    cols = topic_columns(board)
    long = board.unpivot("pos", cols, "topic_col", "tag")
    return long.select(
        F.substring("topic_col", 6, 10).cast("int").alias("topic_id"),
        (F.col("pos") + 1).cast("int").alias("tag_rank"),
        "tag",
    )


def topic_tag_sets(board: DataFrame) -> DataFrame:
    """Distinct (topic_id, tag) pairs of a board, hinted for broadcast (a
    board has at most rows x topic columns cells)."""
    return checked_broadcast(
        topic_tags(board).select("topic_id", "tag").distinct(),
        bound=board,
        per_row=len(topic_columns(board)),
    )


def tagged_posts(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Posts with at least one hashtag: ``keep`` columns, tags, text."""
    keep = keep or ["post_id"]
    return (
        posts.select(*keep, "text", hashtags("text").alias("tags"))
        .where(F.size("tags") > 0)
    )


def tag_word_counts(posts: DataFrame, res: WordResources) -> DataFrame:
    """Tag context table: (tag, word, n = count(tag, word)) with n > 0.

    One pass over the corpus: untagged posts are dropped before any word work,
    and each post adds one to a pair for every occurrence of its tag and word,
    repeats included."""
    words = post_content_words(tagged_posts(posts), res, keep=["tags"])
    return (
        words.select("tags", F.explode("words").alias("word"))
        .select(F.explode("tags").alias("tag"), "word")
        .groupBy("tag", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def topic_tag_context(tag_words: DataFrame, board: DataFrame) -> DataFrame:
    """(topic_id, tag, word, n) for each tag of each topic; a tag listed under
    several topics feeds each of them."""
    return tag_words.join(topic_tag_sets(board), "tag", "inner").select(
        "topic_id", "tag", "word", "n"
    )


def topic_lexicon(tag_words: DataFrame, board: DataFrame) -> DataFrame:
    """(topic_id, word, frequency): co-occurring word counts summed over the
    topic's tags, plus 1 for each of its tags that occurs in a post with
    both a tag and a content word.

    A tag occurs in such a post exactly when it has a row in ``tag_words``,
    so one pass suffices: every (topic, tag, word) row contributes its count
    to the word and a marker to the tag, and the topic's total for a word is
    its summed count plus 1 if any marker names it."""
    joined = tag_words.join(topic_tag_sets(board), "tag", "inner")
    entries = F.array(
        F.struct(F.col("word").alias("w"), F.col("n").alias("c"), F.lit(False).alias("own")),
        F.struct(F.col("tag").alias("w"), F.lit(0).cast("long").alias("c"), F.lit(True).alias("own")),
    )
    rows = joined.select("topic_id", F.explode(entries).alias("e"))
    return rows.groupBy("topic_id", F.col("e.w").alias("word")).agg(
        (F.sum("e.c") + F.max(F.col("e.own").cast("long"))).alias("frequency")
    )


def merge_lexicons(lexicon: DataFrame) -> DataFrame:
    """Totals of appended lexicon pieces: one row per (topic_id, word) with
    the summed frequency and the number of pieces. Repeats add up."""
    return lexicon.groupBy(F.col("topic_num").cast("int").alias("topic_id"), "word").agg(
        F.sum("frequency").alias("frequency"), F.count(F.lit(1)).alias("pieces")
    )


def topic_tag_overlap(board: DataFrame) -> DataFrame:
    """Tags listed under two or more topics, with the sorted topic ids and
    the best (smallest) rank over all listings."""
    long = topic_tags(board)
    return (
        long.groupBy("tag")
        .agg(
            F.sort_array(F.collect_set("topic_id")).alias("topic_ids"),
            F.min("tag_rank").alias("best_rank"),
        )
        .withColumn("topics", F.size("topic_ids").cast("int"))
        .where(F.col("topics") >= 2)
        .select("tag", "topics", "topic_ids", F.col("best_rank").cast("int"))
    )


def board_match(trained: DataFrame, board: DataFrame) -> DataFrame:
    """For each trained topic (rows topic_id, tag), the published topic of
    ``board`` whose tag set overlaps it most: (topic_id, published_id,
    shared tags, jaccard = shared / size of the union). Ties go to the lower
    published id; a trained topic sharing no tag gets no row. Both sides
    hold at most a board's worth of tags per topic."""
    published = topic_tag_sets(board).select(F.col("topic_id").alias("published_id"), "tag")
    mine = trained.select("topic_id", "tag").distinct()
    sizes_t = mine.groupBy("topic_id").agg(F.count(F.lit(1)).alias("_nt"))
    sizes_p = published.groupBy("published_id").agg(F.count(F.lit(1)).alias("_np"))
    shared = (
        mine.join(published, "tag", "inner")
        .groupBy("topic_id", "published_id")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(sizes_t, "topic_id")
        .join(F.broadcast(sizes_p), "published_id")
        .withColumn("jaccard", F.col("shared") / (F.col("_nt") + F.col("_np") - F.col("shared")))
    )
    best = F.max(F.struct("jaccard", (-F.col("published_id")).alias("_neg"), "shared"))
    return shared.groupBy("topic_id").agg(best.alias("_b")).select(
        "topic_id",
        (-F.col("_b._neg")).cast("int").alias("published_id"),
        F.col("_b.shared").alias("shared"),
        F.col("_b.jaccard").alias("jaccard"),
    )


def topic_of_posts(occurrences: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """(post_id, topic_id): for each post, the topic whose tags include most of
    its tag occurrences, the lowest of equals. Posts without such a tag have no
    row. ``topic_tags`` holds distinct (topic_id, tag) pairs."""
    shared = occurrences.join(topic_tags, "tag").groupBy("post_id", "topic_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("topic_id")).alias("negative")))
    return shared.groupBy("post_id").agg((-best["negative"]).cast("int").alias("topic_id"))


def topic_purity(occurrences: DataFrame, trained: DataFrame, published: DataFrame) -> DataFrame:
    """(topic_id, posts, board_topic, purity) of trained topics with posts.

    Each post is labelled with a trained and with a published topic
    (``topic_of_posts``). ``board_topic`` is the commonest published topic among
    a trained topic's posts, the lowest of equals, and ``purity`` its share."""
    both = topic_of_posts(occurrences, trained).join(
        topic_of_posts(occurrences, published).withColumnRenamed("topic_id", "board_topic"), "post_id"
    )
    pairs = both.groupBy("topic_id", "board_topic").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("board_topic")).alias("negative")))
    return pairs.groupBy("topic_id").agg(F.sum("n").alias("posts"), best.alias("best")).select(
        "topic_id", "posts", (-F.col("best.negative")).cast("int").alias("board_topic"),
        (F.col("best.n") / F.col("posts")).alias("purity"),
    )
