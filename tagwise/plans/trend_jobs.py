"""What the published topics say about the corpus over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import hashtags
from tagwise.operators import profiles as pf
from tagwise.operators.words import WordResources
from tagwise.sources.posts import read_clean_posts
from tagwise.sources.tables import read_table

CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
KEYWORDS = 5


def _best_topics(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    """(user_id, topic_id, score): each owner's best published topic."""
    lexicon = read_table(spark, data_dir, "published_lexicon")
    terms = pf.user_term_counts(posts, WordResources.read(spark, data_dir))
    return pf.best_user_topic(pf.user_topic_scores(pf.match_user_terms(terms, lexicon, bound=lexicon)))


def _dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_posts(spark, data_dir, ["post_id", "user_id", "ts", "text"]).where("ts is not null")


def daily_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, topic_id, posts, users): posts and their authors per UTC day and best
    published topic. A post is scored as a user is, from its own terms alone."""
    day = F.window("ts", "1 day")["start"]
    # The author brings the day along, so that the post isn't looked up again.
    author = F.struct("user_id", day.alias("day"))
    posts = _dated_posts(spark, data_dir).select("post_id", author.alias("user_id"), "text")
    terms = pf.post_terms(posts, WordResources.read(spark, data_dir))
    topic = pf.best_topic(F.col("terms"), read_table(spark, data_dir, "published_lexicon"))
    return (
        terms.select("user_id", topic.alias("topic_id"))
        .where("topic_id is not null")
        .select(F.to_date(F.date_format("user_id.day", "yyyy-MM-dd")).alias("day"), "topic_id", "user_id.user_id")
        .groupBy("day", "topic_id", "user_id")
        .agg(F.count(F.lit(1)).alias("posts"))
        .groupBy("day", "topic_id")
        .agg(F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("users"))
    )


def backtest_keywords(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How often users' later posts carry the keywords that their earlier posts
    give: (user_id, topic_id, later_posts, hit_posts, keywords_hit).

    Posts before ``cutoff`` give each user five keywords; users with keywords and
    a later tagged post are returned, also those without a hit."""
    posts = _dated_posts(spark, data_dir)
    earlier = F.col("ts") < F.lit(cutoff)
    best = _best_topics(spark, data_dir, posts.where(earlier).drop("ts"))
    keywords = pf.user_keywords(best, read_table(spark, data_dir, "topic_board"), KEYWORDS)
    keywords = keywords.groupBy("user_id", "topic_id").agg(F.collect_list("tag").alias("keywords"))
    later = posts.where(~earlier).select("user_id", hashtags("text").alias("tags")).where(F.size("tags") > 0)
    found = [F.max(F.array_contains("tags", F.get("keywords", F.lit(i))).cast("int")) for i in range(KEYWORDS)]
    return later.join(keywords, "user_id").groupBy("user_id", "topic_id").agg(
        F.count(F.lit(1)).alias("later_posts"),
        F.count_if(F.arrays_overlap("tags", "keywords")).alias("hit_posts"),
        sum((F.coalesce(hit, F.lit(0)) for hit in found), F.lit(0)).alias("keywords_hit"),
    )
