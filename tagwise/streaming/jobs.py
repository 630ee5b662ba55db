"""Stream jobs over the raw status stream of a data folder.

Each job reads ``status_stream`` as a file stream, runs until the data
available now is consumed (a live deployment uses 5-second micro-batches
instead, see ``tagwise.streaming.runs``), and returns its output as stored.
Checkpoints and outputs go to fresh folders under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.operators import corpus as cp
from tagwise.operators import topic_model as tm
from tagwise.session import work_path
from tagwise.sources import payloads
from tagwise.sources.posts import merge_stream
from tagwise.sources.tables import read_table
from tagwise.streaming import runs, totals
from tagwise.streaming import statuses as st

# A pattern, so that the stream source takes a single file as well as a folder.
STATUS_FILES = "status_stream.parque[t]"
TAG_VIEW_COUNTS = "window_start timestamp, tag string, word string, n long"
# The scheduled refit of the stream's topics.
REFIT = tm.TopicModelConfig(topics=5, sweeps=5, top_tags=30)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.read_status_stream(spark, f"{data_dir}/{STATUS_FILES}")


def _folders(stream: DataFrame, folder: str) -> DataFrame:
    """Everything written to ``folder`` once the stream's new rows are added."""
    spark, schema = stream.sparkSession, stream.schema
    runs.run_to_end(runs.start_folders(stream, f"{folder}/out", f"{folder}/checkpoint"))
    return runs.read_folders(spark, f"{folder}/out", schema).drop("batch_id")


def window_totals(
    lines: DataFrame, summarize: Callable[[DataFrame], DataFrame], total: str, folder: str
) -> DataFrame:
    """Totals per key over all lines that arrived so far, where ``summarize``
    gives the keys and ``total`` of a batch. A later call with the same folder
    goes on where the last one stopped."""
    runs.run_to_end(totals.start_totals(lines, summarize, total, folder))
    return totals.read_totals(lines.sparkSession, f"{folder}/table", summarize(lines).schema, total)


def ingest(
    spark: SparkSession,
    source: str,
    archive: str,
    rejects: str,
    checkpoint: str,
    file_glob: str | None = None,
    live: bool = False,
    max_files_per_trigger: int = runs.BATCH_FILES,
):
    """Parse every line, append statuses to ``archive`` and bad lines (with
    a reason) to ``rejects``, one replaceable folder per batch. Restarting
    with the same checkpoint resumes without loss or duplicates."""
    lines = runs.read_status_stream(spark, source, file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_status_lines(batch).persist()
        good = parsed.where(F.col("reject_reason").isNull())
        s = F.col("status")
        good.select(
            "line_id",
            "arrived_at",
            s["id"].alias("status_id"),
            payloads.status_created_at(s["created_at"]).alias("created_at"),
            s["user"]["id_str"].alias("user_id"),
            s["lang"].alias("lang"),
            s["text"].alias("text"),
        ).write.mode("overwrite").parquet(runs.batch_folder(archive, batch_id))
        parsed.where(F.col("reject_reason").isNotNull()).select(
            "line_id", F.col("reject_reason").alias("reason")
        ).write.mode("overwrite").parquet(runs.batch_folder(rejects, batch_id))
        parsed.unpersist()

    return runs.start_batches(lines, handle, checkpoint, live)


def ingest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status archive after the whole stream is consumed."""
    base = work_path(spark, "status-ingest")
    runs.run_to_end(
        ingest(
            spark, f"{data_dir}/{STATUS_FILES}", f"{base}/archive", f"{base}/rejects", f"{base}/checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/archive").drop("batch_id")


def stream_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable 25% sample of the streamed statuses: (line_id, text)."""
    kept = st.sample(st.status_texts(_lines(spark, data_dir))).select("line_id", "text")
    return _folders(kept, work_path(spark, "stream-sample"))


def stream_tag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, key_pos, tag, words) for every key of every status."""
    pairs = st.tag_words(st.status_texts(_lines(spark, data_dir)))
    return _folders(pairs.select("line_id", "key_pos", "tag", "words"), work_path(spark, "stream-tag-words"))


def stream_tag_word_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All words per one-minute arrival window and key over a 25% sample of the
    stream. A later call with the same ``folder`` resumes."""
    pairs = st.tag_words(st.sample(st.status_texts(_lines(spark, data_dir))))
    return st.window_tag_words(_folders(pairs, folder or work_path(spark, "stream-tag-windows")))


def stream_tag_word_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """(window_start, tag, word, n) over the whole stream. A later call with the
    same ``folder`` resumes."""
    return window_totals(
        _lines(spark, data_dir),
        lambda lines: st.window_tag_word_counts(st.status_texts(lines)),
        "n",
        folder or work_path(spark, "stream-tag-counts"),
    )


def stream_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_start, piece, n): raw space-separated pieces per window."""
    return window_totals(
        _lines(spark, data_dir),
        lambda lines: st.window_split_pieces(st.status_texts(lines)),
        "n",
        work_path(spark, "stream-pieces"),
    )


def top_stream_tags_per_window(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keys carried by the most statuses in each window, ranked on
    the stored counts, since ranking windows are not available on streams."""
    counts = window_totals(
        _lines(spark, data_dir),
        lambda lines: st.window_key_statuses(st.status_texts(lines)),
        "statuses",
        work_path(spark, "stream-key-counts"),
    )
    order = Window.partitionBy("window_start").orderBy(F.desc("statuses"), "tag")
    return (
        counts.withColumn("tag_rank", F.row_number().over(order).cast("int"))
        .where(F.col("tag_rank") <= n)
        .select("window_start", "tag_rank", "tag", "statuses")
    )


def run_tag_view(spark: SparkSession, source: str, folder: str, live: bool = True):
    """Start the live tag view: a stream that adds each micro-batch to the view's
    table in ``folder``. Stop it gracefully with ``runs.run_for(query, 3600)``;
    started again with the same folder, it resumes without loss or duplicates."""
    lines = runs.read_status_stream(spark, source)
    return totals.start_totals(lines, _tag_view_counts, "n", folder, live)


def read_tag_view(spark: SparkSession, folder: str) -> DataFrame:
    """(window_start, tag, statuses, top_words) of every window so far, as of the
    newest finished micro-batch. Can be read while the stream runs."""
    counts = totals.read_totals(spark, f"{folder}/table", TAG_VIEW_COUNTS, "n")
    return st.tag_view(counts)


def _tag_view_counts(lines: DataFrame) -> DataFrame:
    return st.tag_view_counts(st.status_texts(lines))


def live_tag_view(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The live tag view after all lines there are: per minute and hashtag, how
    many statuses carried it and the five words seen most with it."""
    folder = folder or work_path(spark, "tag-view")
    runs.run_to_end(run_tag_view(spark, f"{data_dir}/{STATUS_FILES}", folder, live=False))
    return read_tag_view(spark, folder)


def stream_event_time_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Words per key in one-minute windows of status creation time, without
    statuses that came after their window had closed, 60 seconds past its end.
    A later call with the same ``folder`` resumes."""
    statuses = st.status_texts(_lines(spark, data_dir)).select("line_id", "arrived_at", "created_at", "text")
    return st.event_time_tag_words(_folders(statuses, folder or work_path(spark, "stream-event-windows")))


def refresh_model(
    spark: SparkSession,
    source: str,
    folder: str,
    cfg: tm.TopicModelConfig = REFIT,
    live: bool = False,
    interval: str = "2 minutes",
    max_files_per_trigger: int = runs.BATCH_FILES,
):
    """On each batch: archive its statuses, refit the topic model on all archived
    ones, and publish the top tags as model version ``batch_id``.

    Each version also keeps its state, every tag occurrence with its topic. The
    next refit goes on from there with the new statuses added, so it neither
    reads the archive again nor starts over. ``folder`` holds the ``archive``,
    ``states``, ``models`` and the stream's checkpoint; one folder per batch is
    replaced if the batch is replayed. A live stream refits every ``interval``."""
    lines = runs.read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        archived = runs.batch_folder(f"{folder}/archive", batch_id)
        payloads.statuses(batch).select("line_id", "status_id", "user_id", "text").write.mode("overwrite").parquet(archived)
        posts = (
            spark.read.parquet(archived)
            .where("user_id is not null and status_id is not null")
            .select(F.col("status_id").alias("post_id"), "user_id", "text")
            .dropDuplicates(["post_id"])
        )
        state = tm.init_assignments(cp.tag_occurrences(cp.tagged_posts(posts)), cfg)
        if batch_id:
            before = spark.read.parquet(runs.batch_folder(f"{folder}/states", batch_id - 1))
            state = before.unionByName(state.join(before.select("post_id"), "post_id", "left_anti"))
        state = tm.resume(state, cfg, sweeps_before=batch_id * cfg.sweeps)
        state.write.mode("overwrite").parquet(runs.batch_folder(f"{folder}/states", batch_id))
        top = tm.top_topic_tags(state, cp.build_vocabulary(state), cfg)
        top.write.mode("overwrite").parquet(runs.batch_folder(f"{folder}/models", batch_id))

    return runs.start_batches(lines, handle, f"{folder}/checkpoint", live, interval=interval)


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """(model_version, topic_id, tag_rank, tag, phi) of every published version."""
    models = spark.read.parquet(f"{folder}/models")
    return models.select(F.col("batch_id").alias("model_version"), "topic_id", "tag_rank", "tag", "phi")


def stream_refresh_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Model versions published by the refresh stream. A later call with the same
    ``folder`` resumes."""
    folder = folder or work_path(spark, "stream-refresh")
    runs.run_to_end(refresh_model(spark, f"{data_dir}/{STATUS_FILES}", folder))
    return model_versions(spark, folder)


def merge_stream_into_corpus(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The clean corpus with the streamed posts and without deleted ones, written
    to ``target``."""
    merged = merge_stream(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "status_stream"))
    target = target or work_path(spark, "merged-corpus")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def stream_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, keys) for every status of the stream table."""
    s = st.status_texts(read_table(spark, data_dir, "status_stream"))
    return st.with_keys_and_words(s).select("line_id", "keys")


def filter_tracked_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """English statuses matching a tracked term or carrying a hashtag."""
    return st.tracked(st.status_texts(read_table(spark, data_dir, "status_stream")))
