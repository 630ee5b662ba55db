"""Seeded uniforms that depend only on a key string.

``u(key) = (first 8 hex digits of md5(key) as an unsigned integer + 0.5) / 2^32``
is a pure function of the key, so draws are the same on every replay, restart
and partitioning, and any SQL engine with MD5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(key: Column) -> Column:
    """Uniform draw in (0, 1) from the MD5 of a string key."""
    head = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (head + F.lit(0.5)) / F.lit(TWO_POW_32)


def draw_key(*parts: Column | str | int) -> Column:
    """Join key parts with ':' (numbers in decimal)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])
