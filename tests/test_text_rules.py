"""Text rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagwise.functions import text as tx

CASES = [
    ("Go #Eagles! #NFL #nfl", ["eagles", "nfl", "nfl"], ["go", "eagles", "nfl", "nfl"],
     ["#eagles", "#nfl", "#nfl"]),
    ("#COVID19 #2022goals", ["covid"], ["covid", "goals"], ["#covid"]),
    ("#a#b ##c #_", ["a", "b", "c", "_"], ["a", "b", "c", "_"], ["#a", "#b", "#c", "#_"]),
    ("#café time", ["caf"], ["caf", "time"], ["#caf"]),
    ("see https://x.co/p#top @bob#hi now", ["top", "hi"], ["see", "now"], ["#top", "#hi"]),
    ("mail a@b.com, don't", [], ["mail", "a", "don", "t"], []),
    ("http://x.co after", [], ["after"], []),
    ("HTTP://X.CO stays", [], ["http", "x", "co", "stays"], []),
    ("", [], [], []),
    (None, [], [], []),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, text string")


def test_hashtags_tokens_and_stream_keys(texts):
    got = {
        r["id"]: r
        for r in texts.select(
            "id",
            tx.hashtags("text").alias("tags"),
            tx.tokens("text").alias("tokens"),
            tx.stream_tag_keys("text").alias("keys"),
        ).collect()
    }
    for i, (_text, tags, toks, keys) in enumerate(CASES):
        assert got[i]["tags"] == tags, (i, got[i]["tags"])
        assert got[i]["tokens"] == toks, (i, got[i]["tokens"])
        assert got[i]["keys"] == keys, (i, got[i]["keys"])


def test_normalize_keeps_length_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, "Héllo, #World_2!\n"), (2, ""), (3, None), (4, "a😀b")], "id int, text string"
    )
    got = {r["id"]: r["clean"] for r in df.select("id", tx.normalize_text("text").alias("clean")).collect()}
    assert got[1] == "h llo  #world_   "
    assert got[2] == ""
    assert got[3] is None
    assert got[4] == "a b"


def test_strip_urls_and_mentions(spark):
    df = spark.createDataFrame(
        [(1, "a http://x.co/y b @bob c"), (2, "mail me@host.org now"), (3, "http alone")],
        "id int, text string",
    )
    got = {
        r["id"]: r["s"]
        for r in df.select("id", tx.strip_urls_mentions("text").alias("s")).collect()
    }
    assert got == {1: "a  b  c", 2: "mail me now", 3: "http alone"}


def test_username_keys(spark):
    df = spark.createDataFrame(
        [(1, "  @Plawil_0\n"), (2, "plawil_0"), (3, " "), (4, None), (5, "@@x")],
        "id int, name string",
    )
    got = {r["id"]: r["k"] for r in df.select("id", tx.normalize_username("name").alias("k")).collect()}
    assert got == {1: "plawil_0", 2: "plawil_0", 3: None, 4: None, 5: "@x"}


def test_project_posts_derives_ids_for_copies(spark):
    from tagwise.sources.posts import project_posts

    # Made-up input with another column layout and an exact copy.
    raw = spark.createDataFrame(
        [(7, "a #x"), (7, "a #x"), (8, "b")], "uid long, tweet string"
    )
    posts = project_posts(raw, "uid", "tweet")
    rows = posts.collect()
    assert len(rows) == 3 and len({r["post_id"] for r in rows}) == 3
    assert {r["user_id"] for r in rows} == {"7", "8"}


def test_compat_stream_keys_keep_every_piece(spark):
    df = spark.createDataFrame([(1, "#COVID19 #2022goals"), (2, "no tags")], "id int, text string")
    got = {r["id"]: r["k"] for r in df.select("id", tx.stream_tag_keys("text", compat=True).alias("k")).collect()}
    assert got[1] == ["#covid", "", "", "#", "", "", "", "goals"]
    assert got[2] == []
