"""Corpus jobs: per-user tag lists, corpus size, vocabulary and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import corpus as cp
from tagwise.sources.posts import read_clean_posts

_POST_COLS = ["post_id", "user_id", "text"]


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.tagged_posts(read_clean_posts(spark, data_dir, _POST_COLS))


def group_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the (post_id, tags) of each tagged post."""
    return cp.group_user_tags(_tagged(spark, data_dir))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, tagged posts, tag tokens, distinct tags, most posts of a user."""
    return cp.corpus_stats(_tagged(spark, data_dir))


def build_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense tag ids in order of first occurrence."""
    return cp.build_vocabulary(cp.tag_occurrences(_tagged(spark, data_dir)))


def encode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag occurrence as its vocabulary id."""
    occ = cp.tag_occurrences(_tagged(spark, data_dir))
    return cp.encode_tags(occ, cp.build_vocabulary(occ))
