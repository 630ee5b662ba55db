"""Stream transformations of raw status lines.

Every function here works on streaming and batch DataFrames alike, so a
stream's result can be checked against the same code run as a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.draws import draw_key, uniform
from tagwise.functions.text import hashtags, long_tokens, stream_tag_keys, tokens
from tagwise.sources import payloads

SAMPLE_FRACTION = 0.25
SAMPLE_SEED = 42
WINDOW = "60 seconds"
# Tracked terms of the filtered subscription; '#' stands for "has a tag".
TRACKED_TERMS = ["spark", "bigdata", "ai", "movie"]


def status_texts(lines: DataFrame) -> DataFrame:
    """(line_id, arrived_at, status_id, created_at, user_id, lang, text) of
    lines that are statuses with a string text."""
    return payloads.statuses(lines)


def sample(statuses: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each status with probability ``fraction``; the decision is a
    seeded hash of its line id, so replays and restarts keep the same lines."""
    u = uniform(draw_key(seed, "sample", F.col("line_id")))
    return statuses.where(u < F.lit(fraction))


def with_keys_and_words(statuses: DataFrame) -> DataFrame:
    """Add ``keys`` (hashtag keys, '#' kept) and ``words`` (tokens of five or
    more characters)."""
    return statuses.withColumn("keys", stream_tag_keys("text")).withColumn(
        "words", long_tokens("text")
    )


def tag_words(statuses: DataFrame) -> DataFrame:
    """One row per key occurrence: line_id, arrived_at, key_pos, tag and the
    status's words."""
    kw = with_keys_and_words(statuses)
    return kw.select(
        "line_id",
        "arrived_at",
        F.posexplode("keys").alias("key_pos", "tag"),
        "words",
    ).withColumn("key_pos", F.col("key_pos").cast("int"))


def window_tag_words(pairs: DataFrame, time_col: str = "arrived_at", watermark: str = "10 seconds") -> DataFrame:
    """Per one-minute window and tag, the words of every status carrying the
    tag, in (time, line_id, position) order, repeated per key occurrence."""
    item = F.struct(F.col(time_col).alias("t"), "line_id", "key_pos", "words")
    return (
        pairs.withWatermark(time_col, watermark)
        .groupBy(F.window(time_col, WINDOW).alias("w"), "tag")
        .agg(F.sort_array(F.collect_list(item)).alias("_items"))
        .select(
            F.col("w.start").alias("window_start"),
            "tag",
            F.flatten(F.transform("_items", lambda s: s["words"])).alias("words"),
        )
    )


def window_tag_word_counts(statuses: DataFrame, watermark: str = "10 seconds") -> DataFrame:
    """Per one-minute arrival window, key and word: n = over the window's
    statuses, occurrences of the key times occurrences of the word. Each
    status contributes one row per distinct key and word occurrence, with the
    key's count as weight; state is one count per (window, key, word)."""
    kw = with_keys_and_words(statuses)
    distinct_keys = F.transform(
        F.array_distinct("keys"),
        lambda k: F.struct(k.alias("tag"), F.size(F.filter("keys", lambda x: x == k)).alias("kc")),
    )
    rows = kw.select("arrived_at", "words", F.explode(distinct_keys).alias("k")).select(
        "arrived_at", "k", F.explode("words").alias("word")
    )
    return (
        rows.withWatermark("arrived_at", watermark)
        .groupBy(F.window("arrived_at", WINDOW).alias("w"), F.col("k.tag").alias("tag"), "word")
        .agg(F.sum("k.kc").alias("n"))
        .select(F.col("w.start").alias("window_start"), "tag", "word", F.col("n").cast("long"))
    )


def window_split_pieces(statuses: DataFrame, watermark: str = "10 seconds") -> DataFrame:
    """Per one-minute arrival window, each raw piece of the texts split at
    every single ASCII space, with its number of occurrences."""
    pieces = statuses.select("arrived_at", F.explode(F.split("text", " ", -1)).alias("piece"))
    return (
        pieces.withWatermark("arrived_at", watermark)
        .groupBy(F.window("arrived_at", WINDOW).alias("w"), "piece")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "piece", "n")
    )


def window_key_statuses(statuses: DataFrame, watermark: str = "10 seconds") -> DataFrame:
    """Per one-minute arrival window and key, the number of statuses that
    carry the key at least once."""
    kw = with_keys_and_words(statuses)
    keys = kw.select("arrived_at", F.explode(F.array_distinct("keys")).alias("tag"))
    return (
        keys.withWatermark("arrived_at", watermark)
        .groupBy(F.window("arrived_at", WINDOW).alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("statuses"))
        .select(F.col("w.start").alias("window_start"), "tag", "statuses")
    )


def tracked(statuses: DataFrame, terms: list[str] | None = None, lang: str = "en") -> DataFrame:
    """Statuses in ``lang`` whose tokens include a tracked term, or that carry
    a hashtag: line_id, status_id, text."""
    terms = terms or TRACKED_TERMS
    term_array = F.array(*[F.lit(t.lower()) for t in terms])
    hit = F.arrays_overlap(tokens("text"), term_array) | (F.size(hashtags("text")) > 0)
    return statuses.where((F.col("lang") == lang) & hit).select("line_id", "status_id", "text")


def split_pieces(lines: DataFrame) -> DataFrame:
    """Raw space-separated pieces of each status text."""
    return lines.select("line_id", F.explode(F.split("text", " ", -1)).alias("piece"))


def tag_view_counts(statuses: DataFrame) -> DataFrame:
    """(window_start, tag, word, n): per one-minute arrival window and hashtag
    ('#' kept), occurrences of the tag times occurrences of each long word,
    summed over the statuses. The row with a null word counts the statuses."""
    keys = F.transform(hashtags("text"), lambda tag: F.concat(F.lit("#"), tag))
    counted = F.transform(
        F.array_distinct("keys"),
        lambda k: F.struct(k.alias("tag"), F.size(F.filter("keys", lambda x: x == k)).alias("times")),
    )
    words = F.concat(F.array(F.lit(None).cast("string")), long_tokens("text"))
    rows = statuses.select("arrived_at", keys.alias("keys"), words.alias("words"))
    rows = rows.select("arrived_at", "words", F.explode(counted).alias("key"))
    rows = rows.select("arrived_at", "key", F.explode("words").alias("word"))
    times = F.when(F.col("word").isNull(), 1).otherwise(F.col("key.times"))
    return (
        rows.groupBy(F.window("arrived_at", WINDOW).alias("w"), F.col("key.tag").alias("tag"), "word")
        .agg(F.sum(times).alias("n"))
        .select(F.col("w.start").alias("window_start"), "tag", "word", "n")
    )


def tag_view(counts: DataFrame, top: int = 5) -> DataFrame:
    """(window_start, tag, statuses, top_words) from ``tag_view_counts``: the up
    to ``top`` words with the highest count, best first, ties in code-point order."""
    is_word = F.col("word").isNotNull()
    order = Window.partitionBy("window_start", "tag").orderBy(is_word, F.desc("n"), "word")
    words = F.sort_array(F.collect_list(F.when(is_word, F.struct("place", "word"))))
    return (
        counts.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= top + 1)
        .groupBy("window_start", "tag")
        .agg(
            F.max(F.when(~is_word, F.col("n"))).alias("statuses"),
            F.transform(words, lambda w: w["word"]).alias("top_words"),
        )
    )


def event_clock(statuses: DataFrame) -> DataFrame:
    """(second, clock): for each second in which statuses arrived, the newest
    creation time among statuses that arrived in earlier seconds."""
    seconds = statuses.groupBy(F.date_trunc("second", "arrived_at").alias("second")).agg(
        F.max("created_at").alias("newest")
    )
    seconds = seconds.withColumn("hour", F.date_trunc("hour", "second"))
    # Hours are few, so only their maxima are put in order as a whole.
    past_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    past_seconds = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest"))
    hours = hours.select("hour", F.max("newest").over(past_hours).alias("before"))
    return seconds.withColumn("within", F.max("newest").over(past_seconds)).join(hours, "hour").select(
        "second", F.greatest("before", "within").alias("clock")
    )


def event_time_tag_words(statuses: DataFrame, lateness: str = "60 seconds") -> DataFrame:
    """Words per key in one-minute windows of status creation time.

    A window closes once a status created ``lateness`` after its end has arrived;
    a status that arrives in a later second than that one is late and dropped.
    Late statuses are told by arrival times alone, so the result doesn't depend
    on batches or file order, and windows that are still open show what they
    hold so far. A creation time after the arrival counts as the arrival time.
    """
    timed = with_keys_and_words(statuses).where("created_at is not null")
    timed = timed.withColumn("created_at", F.least("created_at", "arrived_at"))
    window_end = F.window("created_at", WINDOW)["end"]
    closed = F.coalesce(window_end + F.expr(f"interval {lateness}") <= F.col("clock"), F.lit(False))
    in_time = (
        timed.withColumn("second", F.date_trunc("second", "arrived_at"))
        .join(event_clock(timed), "second")
        .where(~closed)
    )
    pairs = in_time.select("line_id", "created_at", F.posexplode("keys").alias("key_pos", "tag"), "words")
    return window_tag_words(pairs, time_col="created_at")
