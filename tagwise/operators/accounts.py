"""Resolving requested usernames to accounts and their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.text import normalize_username
from tagwise.session import checked_broadcast


def resolve_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """(request_id, user_id, username) for requests naming an account.

    The request's name is trimmed of Unicode white space, loses one leading
    '@' and is compared without case to the account's username."""
    req = requests.select("request_id", normalize_username("username").alias("_key"))
    acc = accounts.select("user_id", "username", F.lower("username").alias("_key"))
    return req.join(acc, "_key", "inner").select("request_id", "user_id", "username")


def unresolved_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """(request_id, username, reason) of requests naming no account."""
    req = requests.select(
        "request_id", "username", normalize_username("username").alias("_key")
    )
    acc = accounts.select(F.lower("username").alias("_key"))
    missing = req.join(acc, "_key", "left_anti")
    reason = F.when(F.col("_key").isNull(), F.lit("empty name")).otherwise(
        F.lit("unknown account")
    )
    return missing.select("request_id", "username", reason.alias("reason"))


def requested_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (user_id, username) named by at least one request."""
    return resolve_requests(requests, accounts).select("user_id", "username").distinct()


def _bounded(requested: DataFrame, requests: DataFrame | None) -> DataFrame | None:
    """``requested`` hinted for broadcast when the request table (which bounds
    it) is small, else None."""
    if requests is None:
        return None
    hinted = checked_broadcast(requested, bound=requests)
    return hinted if hinted is not requested else None


def account_posts(
    requested: DataFrame, posts: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """All posts of the requested accounts: user_id, username, post_id, ts,
    text. With a small request table the accounts are broadcast and the
    posts never move; otherwise the join shuffles on user_id and adaptive
    execution splits an account with very many posts across tasks."""
    small = _bounded(requested, requests)
    return posts.join(small if small is not None else requested, "user_id", "inner").select(
        "user_id", "username", "post_id", "ts", "text"
    )


def latest_posts(
    requested: DataFrame, posts: DataFrame, n: int = 10, requests: DataFrame | None = None
) -> DataFrame:
    """Each requested account's ``n`` most recent posts (ts descending, null
    last, then post_id descending) with recency_rank from 1.

    With a small request table the posts are filtered by a broadcast
    semi-join first. Otherwise they are ranked first and filtered after: the
    ranking window then gets a partial per-partition limit before its
    shuffle, so no account ever sends more than ``n`` rows per map task."""
    order = Window.partitionBy("user_id").orderBy(
        F.col("ts").desc_nulls_last(), F.col("post_id").desc()
    )
    keys = requested.select("user_id")
    small = _bounded(keys, requests)

    def ranked(df: DataFrame) -> DataFrame:
        return df.withColumn("recency_rank", F.row_number().over(order).cast("int")).where(
            F.col("recency_rank") <= n
        )

    if small is not None:
        top = ranked(posts.join(small, "user_id", "left_semi"))
    else:
        top = ranked(posts).join(keys, "user_id", "left_semi")
    return top.select("user_id", "recency_rank", "post_id", "ts", "text")
