"""Lexicon jobs: the tag context table, topic lexicons and board views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import lexicon as lx
from tagwise.operators.words import WordResources
from tagwise.session import work_path
from tagwise.sources import files
from tagwise.sources.posts import read_clean_posts
from tagwise.sources.tables import read_table

_POST_COLS = ["post_id", "user_id", "text"]


def _tag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_clean_posts(spark, data_dir, _POST_COLS)
    return lx.tag_word_counts(posts, WordResources.read(spark, data_dir))


def tag_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, word, n): content words co-occurring with each hashtag."""
    return _tag_words(spark, data_dir)


def topic_tag_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic_id, tag, word, n) for each published topic's tags."""
    board = read_table(spark, data_dir, "topic_board")
    return lx.topic_tag_context(_tag_words(spark, data_dir), board)


def build_topic_lexicon(
    spark: SparkSession, data_dir: str, out_path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Widen each published topic into a lexicon, write it as a headerless CSV
    folder (replacing earlier content unless ``mode='append'``) and return
    the lexicon as (topic_id, word, frequency)."""
    board = read_table(spark, data_dir, "topic_board")
    lexicon = lx.topic_lexicon(_tag_words(spark, data_dir), board)
    path = out_path or work_path(spark, "topic-lexicon")
    files.write_lexicon_csv(lexicon, path, mode)
    if mode == "overwrite":
        back = files.read_lexicon_csv(spark, path)
        return back.select(back.topic_num.alias("topic_id"), "word", "frequency")
    return lexicon


def merge_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of appended lexicon pieces, repeats adding up."""
    return lx.merge_lexicons(read_table(spark, data_dir, "published_lexicon"))


def topic_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published tags listed under several topics."""
    return lx.topic_tag_overlap(read_table(spark, data_dir, "topic_board"))


def scan_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (topic_id, tag_rank, tag) rows of the published board."""
    return lx.topic_tags(read_table(spark, data_dir, "topic_board"))
