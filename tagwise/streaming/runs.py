"""Running stream jobs: the status source, replay-safe sinks, triggers.

Sinks write each micro-batch to its own folder ``<path>/batch_id=<id>`` and
replace that folder when the batch is replayed. With the query's checkpoint
this makes every output exactly-once: after a stop, the restarted query
replays at most the unfinished batch, and its folder is overwritten rather
than appended to. Aggregations write partial results of each batch, which
readers add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagwise.sources.tables import SCHEMAS

MICRO_BATCH = "5 seconds"
# Files that one micro-batch takes in, so that a backlog runs in several.
BATCH_FILES = 1_000


def read_status_stream(
    spark: SparkSession,
    source: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = BATCH_FILES,
) -> DataFrame:
    """Raw status lines (line_id, arrived_at, value) from Parquet files
    arriving in the folder ``source`` (only names matching ``file_glob`` when
    given), read as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["status_stream"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, live: bool, interval: str = MICRO_BATCH):
    """Micro-batches every ``interval`` (5 seconds by default) for a live
    stream; otherwise process what is available now and stop."""
    return writer.trigger(processingTime=interval) if live else writer.trigger(availableNow=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query to finish and release it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a live query run for ``seconds`` (an hour, say), then stop it
    gracefully: the batch in flight completes and is committed to the
    checkpoint, so a later start resumes right after it."""
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    live: bool = False,
    output_mode: str = "append",
    interval: str = MICRO_BATCH,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` for every batch."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, live, interval).start()


def start_folders(
    stream: DataFrame, path: str, checkpoint: str, live: bool = False, output_mode: str = "append"
) -> StreamingQuery:
    """Write every batch of ``stream`` to its own replaceable folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return start_batches(stream, handle, checkpoint, live, output_mode)


def file_system(spark: SparkSession, path: str):
    """A path and the file system it lies on, whatever store that is."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def read_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written by ``start_folders`` (empty when none), with the
    batch id as column ``batch_id``."""
    jvm_path, fs = file_system(spark, path)
    if not fs.exists(jvm_path):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("int"))
    with_batch = T.StructType(
        [f for f in schema.fields if f.name != "batch_id"]
        + [T.StructField("batch_id", T.IntegerType(), True)]
    )
    return spark.read.schema(with_batch).parquet(path)
