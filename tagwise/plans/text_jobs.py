"""Per-post text jobs: normalized text, hashtags, tokens and content words.

Jobs over "each post" keep one row per distinct ``post_id`` (authorless posts
included); jobs over the clean corpus also drop posts without an author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions import text as tx
from tagwise.operators import profiles, words
from tagwise.operators.words import WordResources
from tagwise.sources.posts import read_clean_posts, read_distinct_posts


def normalize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text lower-cased with every character other than '#', '_'
    and a-z turned into one space."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return posts.select("post_id", tx.normalize_text("text").alias("clean"))


def extract_post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's hashtags in order, lower-cased, without '#'."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return posts.select("post_id", tx.hashtags("text").alias("tags"))


def strip_urls_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text without URLs and @-mentions."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return posts.select("post_id", tx.strip_urls_mentions("text").alias("stripped"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's lower-case word tokens."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return posts.select("post_id", tx.tokens("text").alias("tokens"))


def long_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tokens of five or more characters."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return posts.select("post_id", tx.long_tokens("text").alias("words"))


def dictionary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tokens of 3+ characters that are in the word list."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return words.dictionary_tokens(posts, WordResources.read(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tokens without stop words."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return words.remove_stop_words(posts, WordResources.read(spark, data_dir))


def tag_word_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct candidate content word with its Penn tag and class."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return words.candidate_pos(posts, WordResources.read(spark, data_dir))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate occurrence with its class and lemma."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return words.lemmatized_candidates(posts, WordResources.read(spark, data_dir))


def post_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's lemmatized content words in order."""
    posts = read_distinct_posts(spark, data_dir, ["post_id", "text"])
    return words.post_content_words(posts, WordResources.read(spark, data_dir))


def filter_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts with at least one hashtag, with their tags."""
    posts = read_clean_posts(spark, data_dir, ["post_id", "user_id", "text"])
    return posts.select("post_id", "user_id", tx.hashtags("text").alias("tags")).where(
        F.size("tags") > 0
    )


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean post's profile terms: hashtags then content words."""
    posts = read_clean_posts(spark, data_dir, ["post_id", "user_id", "text"])
    return profiles.post_terms(posts, WordResources.read(spark, data_dir))


def filter_tagged_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts with both a hashtag and a content word."""
    posts = read_clean_posts(spark, data_dir, ["post_id", "user_id", "text"])
    tagged = posts.withColumn("tags", tx.hashtags("text")).where(F.size("tags") > 0)
    with_words = words.post_content_words(
        tagged, WordResources.read(spark, data_dir), keep=["post_id", "user_id", "tags"]
    )
    return with_words.where(F.size("words") > 0).select(
        "post_id", "user_id", "tags", "words"
    )
