"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.groups import ONE_TASK_ROWS, join_groups
from tagwise.session import materialize


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of a link ``a, b``; the root is the smallest
    node that links lead to.

    Alternating stars: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows, until nothing changes. The number of
    turns grows with the logarithm of the longest chain. A node's neighbours
    are never gathered in one row.
    """
    links, _ = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        total = 2 * links.count()
        larger = _to_smallest(links.union(links.select("b", "a")), total).where("b > a").select("b", "least")
        larger = _renamed(larger)
        if total > ONE_TASK_ROWS:
            larger, _ = materialize(larger, "links")
        smaller = _to_smallest(larger, total)
        own = smaller.select("a", "least").union(smaller.select("b", "least"))
        links, _ = materialize(_renamed(own), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _to_smallest(links: DataFrame, total: int) -> DataFrame:
    """Links with ``least``, the smallest of ``a`` and all nodes it links to."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("links"))
    if total > ONE_TASK_ROWS:
        smallest, _ = materialize(smallest, "smallest")
    return join_groups(links, smallest, "a", "links", total)


def _renamed(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("a", "b").where("a != b").distinct()
