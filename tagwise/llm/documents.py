"""Reading the document table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are handled together up to about this many bytes.
PORTION_BYTES = 1_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(text: str | Column = "text") -> Column:
    """A document's whole text; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def utf8(text: str | Column = "text") -> Column:
    """The text's UTF-8 bytes, which Python workers take without decoding."""
    return text_or_empty(text).cast("binary")


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that hold ``PORTION_BYTES`` and the
    rest of one text at most."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), len(texts)]
    return ((int(start), int(end - start)) for start, end in zip(cuts, cuts[1:]) if end > start)
