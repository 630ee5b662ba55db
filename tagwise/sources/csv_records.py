"""Reading large CSV files whose records may span lines, by many tasks.

A line starts a record if an even number of quotation marks comes before it in
its file (a quoted field doubles the marks it holds). So each part of a file is
first read for its number of marks, and of record starts for either state it may
begin in. Adding these up along the file tells where every record starts and its
number, which is the same however the file is cut into parts.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.sources.files import csv_options, restore_empty

# Records of one file that get an id of their own; files are numbered by name.
RECORDS_PER_FILE = 1 << 40

PART = ["file", "part"]
PIECE = "file string, part long, record long, whole boolean, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and the place where their part of it begins."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value"
    )


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of lines of one part of a file; a task may read several."""
    for batch in batches:
        files, parts = batch["file"], batch["part"].to_numpy(zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            same = (parts[start:] == parts[start]) & pc.equal(files[start:], files[start]).to_numpy(zero_copy_only=False)
            end = start + (len(same) if same.all() else int(np.argmin(same)))
            yield (files[start].as_py(), int(parts[start])), batch.slice(start, end - start)
            start = end


def _marks_before(lines: pa.Array) -> np.ndarray:
    """Quotation marks before each line of a run, and in all of it."""
    return np.cumsum([0, *pc.count_substring(lines, '"').to_pylist()])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether a part's marks are odd in number, and its lines with an even and
    an odd number of them before."""
    sums: dict[tuple, list[int]] = {}
    for key, run in _by_part(batches):
        total = sums.setdefault(key, [0, 0, 0])
        odd = (_marks_before(run["value"]) + total[0]) % 2
        total[1] += int((odd[:-1] == 0).sum())
        total[2] += int(odd[:-1].sum())
        total[0] = int(odd[-1])
    flat = [(*key, *total) for key, total in sums.items()]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(["file", "part", "marks", "even", "odd"], row)) for row in flat],
        pa.schema([("file", pa.string()), *[(name, pa.int64()) for name in ("part", "marks", "even", "odd")]]),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and pieces of those that other parts of the file share."""
    key, record, marks, held = None, 0, 0, []
    opened = False  # whether the held lines hold the record's start

    def rows(done: list) -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "part", "record", "whole", "text"]
        )

    for now, run in _by_part(batches):
        done = []
        if now != key:
            if held:
                done.append((*key, record, opened and marks % 2 == 0, "\n".join(held)))
            key, held, opened = now, [], False
            record, marks = run["first"][0].as_py() - 1, run["open"][0].as_py()
        before = _marks_before(run["value"]) + marks
        for line, odd in zip(run["value"].to_pylist(), before % 2):
            if not odd:
                if held:
                    done.append((*key, record, opened, "\n".join(held)))
                held, record, opened = [], record + 1, True
            held.append(line)
        marks = int(before[-1])
        yield rows(done)
    yield rows([(*key, record, opened and marks % 2 == 0, "\n".join(held))] if held else [])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the CSV files under ``path``: ``record_id, record``.

    Ids follow the files' names and the records' places in them, headers included,
    and are the same on every read. Files are UTF-8 with quotation marks doubled
    inside quoted fields. Only records cut by a part's border are moved.
    """
    lines = _lines(spark, path)
    measured = lines.mapInArrow(_measure, "file string, part long, marks long, even long, odd long")
    along = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum("marks").over(along) % 2, F.lit(0))
    starts = F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd"))
    parts = measured.withColumn("open", opened).withColumn("starts", starts)
    parts = parts.select(*PART, "open", F.coalesce(F.sum("starts").over(along), F.lit(0)).alias("first"))
    # One row per part of a file (128 MB by default), so few even for large inputs.
    pieces = lines.join(F.broadcast(parts), PART).mapInArrow(_pieces, PIECE)
    cut = pieces.where(~F.col("whole")).groupBy("file", "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))), lambda p: p["text"]), "\n").alias("text")
    )
    records = pieces.where("whole").select("file", "record", "text").unionByName(cut)
    files = parts.select("file").distinct()
    numbers = files.withColumn("number", F.row_number().over(Window.orderBy("file")) - 1)
    return records.join(F.broadcast(numbers), "file").select(
        (F.col("number") * F.lit(RECORDS_PER_FILE) + F.col("record")).alias("record_id"),
        F.regexp_replace("text", r"\r\z", "").alias("record"),
    )


def read_headed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``record_id`` and the named columns, as text, of CSV files with a header.

    All files share one header; columns are found by name, in any order. Values
    stay as written; an unquoted empty field is null, a quoted one is empty.
    """
    records = csv_records(spark, path)
    header = records.where(F.col("record_id") == 0).first()
    if header is None:
        texts = [T.StructField(name, T.StringType()) for name in columns]
        return spark.createDataFrame([], T.StructType([T.StructField("record_id", T.LongType()), *texts]))
    names = next(csv.reader(io.StringIO(header["record"], newline="")))
    missing = set(columns) - set(names)
    if missing:
        raise ValueError(f"no column {', '.join(sorted(missing))} among {', '.join(names)}")
    # Fields are numbered, since a header may repeat a name or hold any character.
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv("record", F.lit(schema), csv_options())
    rows = records.where(F.col("record_id") % RECORDS_PER_FILE != 0).where("record != ''")
    rows = rows.select("record_id", F.explode(F.array(fields)).alias("fields"))
    return rows.select(
        "record_id", *[restore_empty(F.col(f"fields.c{names.index(name)}")).alias(name) for name in columns]
    )
