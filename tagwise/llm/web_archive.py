"""Web pages as WARC files that hold each payload once."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty
from tagwise.llm.groups import join_groups
from tagwise.session import materialize, work_path

# Smaller payloads are stored with every record: a reference saves nothing.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 20_000
BLANK_LINE = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, record_type string, refers_to long, warc_header string, http_header string, "
    "payload_bytes long, payload_digest string, payload string"
)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``).

    Of records with equal payloads of at least ``LEAST_SHARED_BYTES``, the one
    with the smallest page id is a response and holds the bytes; the others are
    revisits that name its digest and id. A null html is an empty payload. Rows
    that repeat the smallest id, and rows without an id, are responses too.
    ``folder`` must not exist. Files are gzip streams of plain WARC 1.1.
    """
    html = text_or_empty("html")
    digests, _ = materialize(
        pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size")),
        "payload-digests",
    )
    shared = (
        digests.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("records"))
        .where("records > 1")
    )
    shared, _ = materialize(shared, "shared-payloads")
    found = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    found = join_groups(found, shared, "digest", "records", digests.count())
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def identifier(number) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    size = F.octet_length("html").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"),
        F.concat(F.lit("Content-Length: "), size, F.lit(BLANK_LINE)),
    )
    block = F.concat("http", F.when(F.col("revisit"), "").otherwise(F.col("html")))
    # White space and control characters would end or split the header line.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        header("WARC-Record-ID", identifier(F.col("page_id"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", address),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(
            F.col("revisit"),
            F.concat(header("WARC-Refers-To", identifier(F.col("first_id"))), header("WARC-Profile", F.lit(PROFILE))),
        ).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        found.withColumn("revisit", revisit)
        .withColumn("http", http)
        .withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", BLANK_LINE)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one WARC stream in the order of ``RECORDS``.

    Raises ``ValueError`` when a stored payload does not have its digest.
    """
    while line := stream.readline():
        lines = [line]
        while (line := stream.readline()) not in (b"\r\n", b""):
            lines.append(line)
        fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:])
        block = stream.read(int(fields["Content-Length"]))
        stream.read(len(BLANK_LINE))
        http, _, payload = block.partition(BLANK_LINE.encode())
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        stored = fields["WARC-Type"] == "response"
        if stored and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not have the digest {digest}")

        def number(name: str) -> int | None:
            digits = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
            return int(digits) if digits else None

        yield (
            number("WARC-Record-ID"),
            fields["WARC-Type"],
            number("WARC-Refers-To"),
            b"".join(lines).decode(),
            http.decode(),
            len(payload) if stored else None,
            digest,
            payload.decode() if stored else None,
        )


def read_archive(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the WARC files in ``folder``, with payloads only where stored.

    Headers are returned exactly as written. ``columns`` limits what leaves the
    Python workers.
    """
    kinds = [field.split(" ") for field in RECORDS.split(", ")]
    chosen = [(at, name, kind) for at, (name, kind) in enumerate(kinds) if columns is None or name in columns]
    arrow = {"long": pa.int64(), "string": pa.string()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append([record[at] for at, _, _ in chosen])
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    def table(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, arrow[kind]) for column, (_, _, kind) in zip(zip(*rows), chosen)],
            [name for _, name, _ in chosen],
        )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, ", ".join(f"{name} {kind}" for _, name, kind in chosen))


def restore_records(records: DataFrame) -> DataFrame:
    """Give revisits the payload columns of the response with their digest."""
    stored = [c for c in ("payload_bytes", "payload") if c in records.columns]
    payloads = records.groupBy("payload_digest").agg(
        F.count("*").alias("records"), *[F.max(c).alias(f"stored_{c}") for c in stored]
    )
    joined = join_groups(records, payloads, "payload_digest", "records", records.count())
    return joined.select([F.col(f"stored_{c}").alias(c) if c in stored else F.col(c) for c in records.columns])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder and read the archive back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    a row per page, from the files alone.
    """
    spark = pages.sparkSession
    folder = work_path(spark, "web-archive")
    write_archive(pages, folder)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    records, _ = materialize(read_archive(spark, folder, names), "archive-records")
    return restore_records(records).select(names)
