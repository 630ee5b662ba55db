"""Loading, round-trip and export jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.lexicon import topic_tags
from tagwise.plans.catalog_jobs import recommended_items
from tagwise.plans.profile_jobs import keyword_rows
from tagwise.session import record, work_path
from tagwise.sources import csv_records, files, payloads
from tagwise.sources import posts as posts_source
from tagwise.sources.posts import project_posts, write_clean_posts
from tagwise.sources.tables import read_table, topic_columns


def load_posts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean posts table (one row per post with an author) and the
    quarantine of authorless rows; return the clean table as stored."""
    base = out_path or work_path(spark, "posts")
    clean, _ = write_clean_posts(
        read_table(spark, data_dir, "posts"), f"{base}/clean", f"{base}/quarantine"
    )
    return clean


def scan_posts_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round-trip the corpus, repeats kept, through a headed CSV folder."""
    path = path or work_path(spark, "posts-csv")
    files.write_posts_csv(read_table(spark, data_dir, "posts"), path)
    return files.read_posts_csv(spark, path)


def scan_lexicon_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round-trip the published lexicon through a headerless CSV folder and
    add each topic's display label."""
    path = path or work_path(spark, "lexicon-csv")
    files.write_lexicon_csv(read_table(spark, data_dir, "published_lexicon"), path)
    back = files.read_lexicon_csv(spark, path)
    return back.select(
        "topic_num", files.topic_label("topic_num").alias("topic_label"), "word", "frequency"
    )


def export_topic_matrix(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the published topics in the wide CSV layout and return its rows."""
    board = read_table(spark, data_dir, "topic_board")
    n_topics = len(topic_columns(board))
    path = path or work_path(spark, "topic-matrix")
    files.write_topic_matrix(topic_tags(board), path, n_topics)
    return files.read_topic_matrix(spark, path, n_topics)


def export_lexicon_csv(
    spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write the published lexicon as a headerless CSV folder (replacing what
    the folder held unless ``mode='append'``) and return the folder's rows."""
    path = path or work_path(spark, "lexicon-export")
    files.write_lexicon_csv(read_table(spark, data_dir, "published_lexicon"), path, mode)
    return files.read_lexicon_csv(spark, path)


def preview_posts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` clean posts with the smallest post_id.

    The corpus is not de-duplicated as a whole: a top-k over post ids (each
    task keeps its k smallest) finds the ``n`` smallest distinct ids, asking
    for twice as many only when copies leave fewer than ``n``, and only those
    posts are read back and de-duplicated."""
    authored = (
        read_table(spark, data_dir, "posts")
        .where(F.col("user_id").isNotNull())
        .select("post_id", "user_id", "text")
    )
    take = n
    while True:
        ids = [r[0] for r in authored.select("post_id").orderBy("post_id").limit(take).collect()]
        first = sorted(set(ids))[:n]
        if len(first) >= n or len(ids) < take:
            break
        take *= 2
    return (
        authored.where(F.col("post_id").isin(first))
        .dropDuplicates(["post_id"])
        .orderBy("post_id")
    )


def flatten_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One post row per stored timeline item with text; broken or empty
    responses are recorded as rejects with a reason."""
    pages = read_table(spark, data_dir, "timeline_pages")
    record(payloads.timeline_rejects(pages), "page-rejects")
    return payloads.timeline_items(pages)


def parse_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statuses of the raw stream lines; other lines are recorded as
    rejects with a reason."""
    lines = read_table(spark, data_dir, "status_stream")
    record(payloads.status_rejects(lines), "status-rejects")
    return payloads.statuses(lines)


def export_user_keywords(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write every user's keywords as 'user<TAB>tag' lines, grouped by user in
    rank order, and return the lines read back."""
    path = path or work_path(spark, "user-keywords")
    files.write_grouped_lines(keyword_rows(spark, data_dir), "user_id", "tag_rank", "tag", path)
    return files.read_grouped_lines(spark, path, "user_id", "tag_rank")


def export_video_titles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write every user's recommended titles as 'user<TAB>title' lines,
    grouped by user in item order, and return the lines read back."""
    path = path or work_path(spark, "video-titles")
    items = recommended_items(spark, data_dir)
    files.write_grouped_lines(items, "user_id", "item_rank", "title", path)
    return files.read_grouped_lines(spark, path, "user_id", "item_rank")


def quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorless post rows set aside by ``load_posts``: (post_id, reason)."""
    return posts_source.quarantined_posts(read_table(spark, data_dir, "posts"))


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored timeline responses that carry no usable items: (page_id,
    reason), reason one of 'invalid json', 'error response', 'no data'."""
    return payloads.timeline_rejects(read_table(spark, data_dir, "timeline_pages"))


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream lines that are not statuses with a text: (line_id, reason),
    reason one of 'invalid json', 'delete notice', 'limit notice',
    'no text'."""
    return payloads.status_rejects(read_table(spark, data_dir, "status_stream"))


def import_posts(
    spark: SparkSession, source: str, target: str, user_column: str = "user_id", text_column: str = "text"
) -> DataFrame:
    """Load headed CSV files as a corpus: (post_id, user_id, text) of every record
    with a user, equal ones included.

    The two columns are found by name and their values stay as written. Ids come
    from each record's place in the files, so they are the same on every load.
    All records are written to ``target`` once, those without a user apart from
    the corpus, under ``has_user=false``.
    """
    records = csv_records.read_headed_csv(spark, source, [user_column, text_column])
    posts = project_posts(records, user_column, text_column, id_col="record_id")
    posts.withColumn("has_user", F.col("user_id").isNotNull()).write.partitionBy("has_user").parquet(target)
    schema = posts.withColumn("has_user", F.lit(True)).schema
    return spark.read.schema(schema).parquet(target).where("has_user").drop("has_user")
