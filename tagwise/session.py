"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a lookup table is hinted for broadcast. Lookup tables
# of this library (word resources, topic boards, keyword hits) are far below
# it; anything larger is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the SparkContext). On a local master with neither set, a fresh folder
    is created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tagwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def checked_broadcast(
    df: DataFrame,
    bound: DataFrame | None = None,
    per_row: int = 1,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is proven small.

    ``bound`` is a table whose row count is an upper bound of ``df``'s (for
    example the raw word list behind a derived word map) once multiplied by
    ``per_row``, the most rows of ``df`` one row of ``bound`` can give (a wide
    board row gives one row per topic column); counting a Parquet table reads
    only its footers. Callers use this for fixed-size resources,
    never for corpus-sized data. Above the limit the table is returned
    unhinted, and Spark's size-based planning and adaptive execution pick the
    join.
    """
    if (bound if bound is not None else df).count() * per_row <= limit:
        return F.broadcast(df)
    return df


def record(df: DataFrame, label: str) -> str:
    """Write a side table (rejects, quarantine) as Parquet to a new folder
    under the shared checkpoint folder and return its path."""
    path = work_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet to a new folder under the shared
    checkpoint folder and return it read back, with the folder's path.

    Like a reliable checkpoint it cuts the lineage and survives the loss of
    any executor; unlike one, later readers see exactly the rows written,
    even where recomputing the plan could give other ones (sampled range
    bounds, generated ids)."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path

