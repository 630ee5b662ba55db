"""JSON payloads: stored timeline responses and raw stream lines.

A document is parsed whole and strictly, then each needed field is read on its
own, so a field of an unexpected type never spoils the others. Broken inputs
become rows of a rejects table with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# created_at of a status, e.g. 'Mon Mar 04 10:00:05 +0000 2024', after the
# leading day name: the offset makes the instant independent of time zone.
STATUS_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _document(raw: str) -> Column:
    """The JSON object that a text consists of as a variant; null for anything
    else. Within brackets, a second document or trailing text is an error."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(raw), F.lit("]")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone & F.col(raw).rlike(r"^\s*\{"), F.variant_get(listed, "$[0]", "variant"))


def _with_document(rows: DataFrame, raw: str) -> DataFrame:
    """Add ``doc``, the parsed text. It passes through ``explode``, which the
    optimizer does not merge with later steps; it would copy the parsing into
    each field that reads the document."""
    return rows.select("*", F.explode(F.array(_document(raw))).alias("doc"))


def _string(document: Column, path: str) -> Column:
    """A field that holds a JSON string; null for other types."""
    field = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(document, path, "string"))


def _integer(document: Column, path: str) -> Column:
    """A field that holds a JSON integer; null for other types."""
    field = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(document, path, "bigint"))


def _present(document: Column, path: str) -> Column:
    """Whether a field is there and not JSON null."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(document, path, "variant")) != "VOID", F.lit(False))


def parse_timeline_pages(pages: DataFrame) -> DataFrame:
    """Add ``items`` (the body's data array) and ``reject_reason`` (null when usable)."""
    parsed = _with_document(pages, "body")
    parsed = parsed.withColumn("items", F.try_variant_get("doc", "$.data", "array<variant>"))
    reason = (
        F.when(F.col("doc").isNull(), F.lit("invalid json"))
        .when(F.col("items").isNull() & _present(F.col("doc"), "$.errors"), F.lit("error response"))
        .when(F.col("items").isNull(), F.lit("no data"))
    )
    return parsed.withColumn("reject_reason", reason).drop("doc")


def timeline_items(pages: DataFrame) -> DataFrame:
    """One row per item with a text of each usable page: page_id, user_id,
    item_pos (0-based in 'data', counting items without text), item_id and
    text (JSON-unescaped)."""
    parsed = parse_timeline_pages(pages).where(F.col("reject_reason").isNull())
    items = parsed.select(
        "page_id", "user_id", F.posexplode("items").alias("item_pos", "item")
    )
    item = F.col("item")
    return items.select(
        "page_id",
        "user_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.try_variant_get(item, "$.id", "string").alias("item_id"),
        _string(item, "$.text").alias("text"),
    ).where("text is not null")


def timeline_rejects(pages: DataFrame) -> DataFrame:
    """(page_id, reason) of pages that are broken or carry no data."""
    return (
        parse_timeline_pages(pages)
        .where(F.col("reject_reason").isNotNull())
        .select("page_id", F.col("reject_reason").alias("reason"))
    )


def parse_status_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` (fields of the parsed line) and ``reject_reason`` (null for
    a status with a string text). Works on batch and streaming DataFrames."""
    parsed = _with_document(lines, value)
    doc = F.col("doc")
    user = F.struct(
        _string(doc, "$.user.id_str").alias("id_str"), _string(doc, "$.user.screen_name").alias("screen_name")
    )
    status = F.struct(
        F.try_variant_get(doc, "$.id", "bigint").alias("id"),
        _string(doc, "$.created_at").alias("created_at"),
        _string(doc, "$.text").alias("text"),
        _string(doc, "$.lang").alias("lang"),
        user.alias("user"),
    )
    # A notice has no text; a status may carry fields of the same names.
    no_text = _string(doc, "$.text").isNull()
    reason = (
        F.when(doc.isNull(), F.lit("invalid json"))
        .when(no_text & _present(doc, "$.delete"), F.lit("delete notice"))
        .when(no_text & _present(doc, "$.limit"), F.lit("limit notice"))
        .when(no_text, F.lit("no text"))
    )
    return parsed.withColumn("status", status).withColumn("reject_reason", reason).drop("doc")


def status_created_at(created_at: Column) -> Column:
    """Parse 'Mon Mar 04 10:00:05 +0000 2024' to a timestamp (instant kept)."""
    return F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit(STATUS_TIME_FORMAT))


def statuses(lines: DataFrame) -> DataFrame:
    """Typed statuses of raw lines that carry a string text."""
    p = parse_status_lines(lines).where(F.col("reject_reason").isNull())
    s = F.col("status")
    return p.select(
        "line_id",
        "arrived_at",
        s["id"].alias("status_id"),
        status_created_at(s["created_at"]).alias("created_at"),
        s["user"]["id_str"].alias("user_id"),
        s["user"]["screen_name"].alias("screen_name"),
        s["lang"].alias("lang"),
        s["text"].alias("text"),
    )


def status_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, reason) of lines that are not usable statuses."""
    return (
        parse_status_lines(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("line_id", F.col("reject_reason").alias("reason"))
    )


def stream_posts(lines: DataFrame) -> DataFrame:
    """What raw lines say about posts: line_id, post_id, deleted, and user_id, ts,
    lang and the whole text of posts that are not deleted.

    A status with a text, a number and an author is a post; a delete notice names
    a post by its number. Other lines give no row."""
    doc = F.col("doc")
    post = F.struct(
        _integer(doc, "$.id").alias("post_id"),
        F.lit(False).alias("deleted"),
        _string(doc, "$.user.id_str").alias("user_id"),
        status_created_at(_string(doc, "$.created_at")).alias("ts"),
        _string(doc, "$.lang").alias("lang"),
        F.when(
            _string(doc, "$.text").isNotNull(),
            F.coalesce(_string(doc, "$.extended.full_text"), _string(doc, "$.text")),
        ).alias("text"),
    )
    notice = F.struct(
        _integer(doc, "$.delete.status.id").alias("post_id"),
        F.lit(True).alias("deleted"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("text"),
    )
    found = _with_document(lines, "value").select("line_id", F.explode(F.array(post, notice)).alias("post"))
    return found.select("line_id", "post.*").where(
        "post_id is not null and (deleted or (user_id is not null and text is not null))"
    )
