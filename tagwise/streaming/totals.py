"""Tables of totals that a stream adds to, batch by batch.

A table is a folder with partial totals in ``parts`` and one small file per
batch in ``versions``, which names the parts that the table consists of after
that batch. Renaming that file into place is the step that publishes a batch:
readers see all of it or none, and a batch that is replayed after a stop is
either redone from the start or, if it was published, left alone. Parts are
merged once there are ``FAN_IN`` of one size, so a table of a million batches
has a few dozen, and a total is rewritten only as often as their sizes double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.streaming import runs

FAN_IN = 8


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the published batches, in order."""
    path, fs = runs.file_system(spark, f"{folder}/versions")
    if not fs.exists(path):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(path)]
    return sorted(int(name) for name in names if name.isdigit())


def _parts(spark: SparkSession, folder: str, version: int) -> list[str]:
    return [row["value"] for row in spark.read.text(f"{folder}/versions/{version}").collect()]


def _publish(spark: SparkSession, folder: str, version: int, parts: list[str]) -> None:
    draft, fs = runs.file_system(spark, f"{folder}/drafts/{version}")
    out = fs.create(draft, True)
    out.write("\n".join(parts).encode())
    out.close()
    final, _ = runs.file_system(spark, f"{folder}/versions/{version}")
    fs.mkdirs(final.getParent())
    if not fs.rename(draft, final):
        raise RuntimeError(f"version {version} of {folder} could not be published")


def _sums(rows: DataFrame, total: str) -> DataFrame:
    keys = [name for name in rows.columns if name != total]
    return rows.groupBy(*keys).agg(F.sum(total).alias(total))


def add_batch(partial: DataFrame, batch_id: int, folder: str, total: str) -> None:
    """Add a batch's partial totals to the table, once however often it is called.

    ``total`` names the column to add up; all others are keys. Parts that no
    version names any more stay for readers of older versions.
    """
    spark = partial.sparkSession
    published = _versions(spark, folder)
    if batch_id in published:
        return
    before = [version for version in published if version < batch_id]
    parts = _parts(spark, folder, before[-1]) if before else []

    level, rows = 0, partial
    while True:
        name = f"{level}-{batch_id}"
        rows.write.mode("overwrite").parquet(f"{folder}/parts/{name}")
        parts.append(name)
        same = [part for part in parts if part.startswith(f"{level}-")]
        if len(same) < FAN_IN:
            break
        parts = [part for part in parts if part not in same]
        rows = _sums(spark.read.schema(partial.schema).parquet(*[f"{folder}/parts/{part}" for part in same]), total)
        level += 1
    _publish(spark, folder, batch_id, parts)


def read_totals(spark: SparkSession, folder: str, schema, total: str) -> DataFrame:
    """The table as of the newest published batch; empty before the first.
    Filters on key columns reach the scan."""
    published = _versions(spark, folder)
    if not published:
        return spark.createDataFrame([], schema)
    parts = _parts(spark, folder, published[-1])
    return _sums(spark.read.schema(schema).parquet(*[f"{folder}/parts/{part}" for part in parts]), total)


def start_totals(
    lines: DataFrame, summarize: Callable[[DataFrame], DataFrame], total: str, folder: str, live: bool = False
) -> StreamingQuery:
    """Keep the table ``folder/table`` up to date with ``summarize`` of a stream.

    A later call with the same folder goes on where the last one stopped.
    Files may come in any order and batches may be of any size."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(summarize(batch), batch_id, f"{folder}/table", total)

    return runs.start_batches(lines, handle, f"{folder}/checkpoint", live)
