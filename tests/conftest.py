"""Shared fixtures: one local Spark session, DuckDB views over a data folder,
and a row comparison that ignores order."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = [
    "posts",
    "accounts",
    "requests",
    "timeline_pages",
    "status_stream",
    "videos",
    "topic_board",
    "published_lexicon",
    "word_list",
    "stop_words",
    "word_pos",
    "word_lemmas",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tagwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> list:
    return sorted((_norm(r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = spark_df.collect()
    rel = con.sql(sql)
    want = rel.fetchall()
    cols = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in rel.columns], (cols, rel.columns)
    g, w = normalized(got), normalized(want)
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; missing {missing}; unexpected {extra}"
        )
