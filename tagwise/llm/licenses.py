"""Finding the licences that texts state, by diagonal voting.

A text's runs of three words are joined to the places of the same runs in
licence wordings. A run at word ``p`` of the text and word ``o`` of a wording
votes for the wording to begin at ``p - o``, its diagonal. A wording that stands
in the text unchanged has all its votes on one diagonal; words put in or left
out move the rest to neighbouring ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty
from tagwise.llm.license_texts import NOTICES, PHRASES

# Words of a run: the shortest phrase has three.
RUN_WORDS = 3
# A wording is found if this share of its words stands in the text, in order.
# A wording of fewer than ten words must stand there unchanged.
LEAST_SHARE = 0.9

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column = "text") -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(text_or_empty(text), SEPARATORS), "")


def _run(words: str, at: Column) -> Column:
    """64-bit hash of the run at a place, whatever its case."""
    return F.xxhash64(*[F.lower(F.get(words, at + i)) for i in range(RUN_WORDS)])


def _run_text(words: str, at: Column) -> Column:
    """The run itself, of which only ASCII letters are lower-cased."""
    return F.translate(F.array_join(F.slice(words, at + 1, RUN_WORDS), " "), UPPER, LOWER)


def wording_runs(spark: SparkSession, wordings: dict[str, dict[str, list[str]]]) -> DataFrame:
    """``run, kind, label, wording, size, offset, run_text`` for each run of each
    wording, by kind and label; at most a few thousand rows."""
    flat = [(kind, label, text) for kind, labels in wordings.items() for label, texts in labels.items() for text in texts]
    rows = spark.createDataFrame(flat, "kind string, label string, wording string")
    rows = rows.withColumn("words", F.split("wording", " ")).withColumn("size", F.size("words"))
    rows = rows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - RUN_WORDS)))
    return rows.select(
        _run("words", F.col("offset")).alias("run"), "kind", "label", "wording", "size", "offset",
        _run_text("words", F.col("offset")).alias("run_text"),
    )


def find_wordings(docs: DataFrame, wordings: dict[str, dict[str, list[str]]]) -> DataFrame:
    """Where wordings, or parts of them, stand in the texts.

    Returns ``doc_id, content, kind, label, wording, start, share``: the text's
    hash, the wording's first word (from 0) and the share of its words that were
    found. Votes are added up by diagonal before neighbouring diagonals merge,
    which are as far apart as words of the wording may lack, so a text with many
    wordings is no large group. Repeated rows count once.
    """
    runs = F.broadcast(wording_runs(docs.sparkSession, wordings))
    text = text_or_empty()
    places = (
        docs.select("doc_id", F.md5(text.cast("binary")).alias("content"), words_of().alias("words"))
        .where(F.size("words") >= RUN_WORDS)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - RUN_WORDS)))
        .withColumn("run", _run("words", F.col("place")))
    )
    wording = ["doc_id", "content", "kind", "label", "wording", "size"]
    diagonals = (
        places.join(runs, "run")
        .where(_run_text("words", F.col("place")) == F.col("run_text"))
        .groupBy(*wording, (F.col("place") - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set("offset").alias("offsets"))
    )
    along = Window.partitionBy(*wording).orderBy("diagonal")
    lacking = F.floor(F.col("size") * F.lit(1 - LEAST_SHARE) + F.lit(1e-9))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > lacking, F.lit(True))
    covered = F.array_distinct(
        F.flatten(F.transform(F.flatten(F.collect_list("offsets")), lambda o: F.sequence(o, o + RUN_WORDS - 1)))
    )
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy(*wording, "place")
        .agg(F.greatest(F.min("diagonal"), F.lit(0)).alias("start"), F.size(covered).alias("found"))
        .select(*wording[:-1], "start", (F.col("found") / F.col("size")).alias("share"))
    )


def scan_licenses(
    docs: DataFrame, phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES
) -> DataFrame:
    """The licences that each text states, one row per input row.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: how often one of the ``phrases`` stands in the text, the
    first and last word where one begins (null without any), their labels, the
    labels with those of ``notices``, each distinct, sorted and joined by commas,
    and the greatest share of a wording found. Wordings have at least three
    words. Null and empty texts have no words. Repeated rows and null ids get
    their own text's result; other columns are ignored.
    """
    found = find_wordings(docs, {"phrase": phrases, "notice": notices})
    whole = F.col("share") >= LEAST_SHARE
    phrase = whole & (F.col("kind") == "phrase")

    def names(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    found = found.groupBy("doc_id", "content").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        names(phrase).alias("base_labels"),
        names(whole).alias("labels"),
        F.max("share").alias("score"),
    )
    texts = docs.select(
        "doc_id", F.md5(text_or_empty().cast("binary")).alias("content"), F.size(words_of()).cast("long").alias("n_words")
    ).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("t.content") == F.col("f.content"))
    return texts.join(found.alias("f"), same, "left").select(
        "t.doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
