"""Declared schemas of the input tables and a reader for a folder of them.

Every table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Reading with a declared schema keeps types stable across files and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "posts": _schema(
        ("post_id", _L), ("user_id", _S), ("ts", _TS), ("lang", _S), ("text", _S)
    ),
    "accounts": _schema(
        ("user_id", _S),
        ("username", _S),
        ("display_name", _S),
        ("created_at", _TS),
        ("followers", _L),
    ),
    "requests": _schema(("request_id", _L), ("username", _S), ("requested_at", _TS)),
    "timeline_pages": _schema(
        ("page_id", _L), ("user_id", _S), ("fetched_at", _TS), ("body", _S)
    ),
    "status_stream": _schema(("line_id", _L), ("arrived_at", _TS), ("value", _S)),
    "videos": _schema(
        ("video_id", _L),
        ("title", _S),
        ("channel", _S),
        ("published_at", _TS),
        ("views", _L),
    ),
    "published_lexicon": _schema(("topic_num", _I), ("word", _S), ("frequency", _L)),
    "word_list": _schema(("word", _S)),
    "stop_words": _schema(("word", _S)),
    "word_pos": _schema(("word", _S), ("penn_tag", _S)),
    "word_lemmas": _schema(("word", _S), ("pos", _S), ("lemma", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema. The topic
    board has none: it has as many topic columns as its model has topics."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def topic_columns(board: DataFrame) -> list[str]:
    """The ``topicN`` columns of a wide topic board, in numeric order."""
    cols = [c for c in board.columns if c.startswith("topic") and c[5:].isdigit()]
    return sorted(cols, key=lambda c: int(c[5:]))
