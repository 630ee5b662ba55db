"""Content words: dictionary filter, stop words, part of speech and lemmas.

The four word resources are small fixed tables. They are folded once into a
single lookup, ``content_word_map`` (one row per candidate word with its Penn
tag, word class and lemma), so turning tokens into content words is one lookup
instead of four. A word is tagged on its own, without context, so a lookup by
word loses nothing.

Per-post outputs look up a post's tokens where they are, in its array
(``found_tokens``): a post is never spread over rows that would have to be
sorted to gather it again. Outputs with a row per token or word join the lookup
to the exploded tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.functions.text import pos_class, tokens
from tagwise.session import checked_broadcast
from tagwise.sources.tables import read_table

MIN_WORD_LEN = 3


@dataclass(frozen=True)
class WordResources:
    """The word list, stop words, Penn tags and lemmas."""

    word_list: DataFrame
    stop_words: DataFrame
    word_pos: DataFrame
    word_lemmas: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "WordResources":
        return cls(
            read_table(spark, data_dir, "word_list"),
            read_table(spark, data_dir, "stop_words"),
            read_table(spark, data_dir, "word_pos"),
            read_table(spark, data_dir, "word_lemmas"),
        )


def dictionary_words(res: WordResources) -> DataFrame:
    """Distinct word-list entries that can match a token (3+ characters)."""
    return (
        res.word_list.select("word")
        .where(F.col("word").isNotNull() & (F.length("word") >= MIN_WORD_LEN))
        .distinct()
    )


def candidate_words(res: WordResources) -> DataFrame:
    """Dictionary words that are not stop words."""
    stops = res.stop_words.select("word").where(F.col("word").isNotNull())
    return dictionary_words(res).join(F.broadcast(stops), "word", "left_anti")


def word_classes(words: DataFrame, res: WordResources) -> DataFrame:
    """Add ``penn_tag`` (null when untagged) and ``pos_class`` to ``words``."""
    tags = res.word_pos.select("word", "penn_tag").dropDuplicates(["word"])
    return words.join(tags, "word", "left").withColumn(
        "pos_class", pos_class("penn_tag")
    )


def content_word_map(res: WordResources) -> DataFrame:
    """One row per candidate word: word, penn_tag, pos_class and lemma.

    The lemma is ``word_lemmas.lemma`` for (word, class) when listed, else the
    word itself. Lemmas are not checked against the word list again."""
    lemmas = (
        res.word_lemmas.select(
            "word", F.col("pos").alias("pos_class"), "lemma"
        ).dropDuplicates(["word", "pos_class"])
    )
    classed = word_classes(candidate_words(res), res)
    return classed.join(lemmas, ["word", "pos_class"], "left").select(
        "word", "penn_tag", "pos_class", F.coalesce("lemma", "word").alias("lemma")
    )


def broadcast_word_map(res: WordResources) -> DataFrame:
    """``content_word_map`` hinted for broadcast; its size is bounded by the
    word list."""
    return checked_broadcast(content_word_map(res), bound=res.word_list)


def exploded_tokens(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``tpos`` (0-based
    token position) and ``token``. Posts without tokens keep one row with
    null ``tpos`` and ``token``."""
    keep = keep or ["post_id"]
    return posts.select(
        *keep, F.posexplode_outer(tokens("text")).alias("tpos", "token")
    )


def found_tokens(toks: Column, lookup: DataFrame) -> Column:
    """The tokens of each array that ``lookup`` (word, value) lists, in order and
    replaced by their value. A null value leaves its word out.

    ``lookup`` holds each word once. It is sent to every worker, as word
    resources are small."""
    table = lookup.toDF("word", "value").toArrow().combine_chunks()
    columns = [pa.concat_arrays(table[name].chunks or [pa.array([], pa.string())]) for name in ("word", "value")]
    known = lookup.sparkSession.sparkContext.broadcast(columns)

    def find(arrays: pa.Array) -> pa.Array:
        words, values = known.value
        found = values.take(pc.index_in(arrays.flatten(), words))
        owners = pc.list_parent_indices(arrays).filter(found.is_valid())
        sizes = np.bincount(owners.to_numpy(zero_copy_only=False), minlength=len(arrays))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), found.drop_null())

    # A filter on the result would otherwise run the lookup a second time.
    return F.arrow_udf(find, "array<string>").asNondeterministic()(toks)


def content_word_rows(
    posts: DataFrame, res: WordResources, keep: list[str] | None = None
) -> DataFrame:
    """One row per content-word occurrence: ``keep`` columns, ``tpos``,
    ``word`` (the token), ``penn_tag``, ``pos_class`` and ``lemma``."""
    toks = exploded_tokens(posts, keep).where(F.length("token") >= MIN_WORD_LEN)
    wmap = broadcast_word_map(res)
    return toks.join(wmap, toks.token == wmap.word, "inner").drop("token")


def post_content_words(
    posts: DataFrame, res: WordResources, keep: list[str] | None = None
) -> DataFrame:
    """One row per post: ``keep`` columns and ``words``, its lemmatized
    content words in order (empty array if none)."""
    lemmas = content_word_map(res).select("word", "lemma")
    return posts.select(*(keep or ["post_id"]), found_tokens(tokens("text"), lemmas).alias("words"))


def dictionary_tokens(posts: DataFrame, res: WordResources) -> DataFrame:
    """One row per post: tokens of 3+ characters found in the word list."""
    words = dictionary_words(res).select("word", F.col("word").alias("value"))
    return posts.select("post_id", found_tokens(tokens("text"), words).alias("words"))


def remove_stop_words(posts: DataFrame, res: WordResources) -> DataFrame:
    """One row per post: its tokens without stop words."""
    stops = [row["word"] for row in res.stop_words.select("word").where("word is not null").distinct().collect()]
    kept = F.filter(tokens("text"), lambda token: ~token.isin(stops))
    return posts.select("post_id", kept.alias("tokens"))


def candidate_pos(posts: DataFrame, res: WordResources) -> DataFrame:
    """One row per distinct candidate word of the corpus with its Penn tag
    and word class."""
    toks = exploded_tokens(posts).where(F.length("token") >= MIN_WORD_LEN)
    cand = checked_broadcast(candidate_words(res), bound=res.word_list)
    seen = toks.join(cand, toks.token == cand.word, "left_semi").select(
        F.col("token").alias("word")
    )
    return word_classes(seen.distinct(), res).select("word", "penn_tag", "pos_class")


def lemmatized_candidates(posts: DataFrame, res: WordResources) -> DataFrame:
    """One row per candidate occurrence: post_id, position among the post's
    candidates, word, pos_class and lemma."""
    rows = content_word_rows(posts, res)
    order = Window.partitionBy("post_id").orderBy("tpos")
    return rows.select(
        "post_id",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "word",
        "pos_class",
        "lemma",
    )
