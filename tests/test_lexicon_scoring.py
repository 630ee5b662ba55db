"""The lexicon and scoring rules on a small hand-worked corpus."""

from __future__ import annotations

import pytest

from tagwise.operators import lexicon as lx
from tagwise.operators.words import WordResources


@pytest.fixture(scope="module")
def inputs(spark):
    posts = spark.createDataFrame(
        [
            (1, "u1", "#Jazz great guitar solo"),
            (2, "u1", "#jazz #live guitar"),
            (3, "u2", "#goal great match"),
            (4, "u2", "great match"),
            (5, "u3", "#live 123"),
            (6, "u4", "zzz"),
        ],
        "post_id long, user_id string, text string",
    )
    res = WordResources(
        spark.createDataFrame([(w,) for w in ["great", "guitar", "solo", "match", "goal"]], "word string"),
        spark.createDataFrame([], "word string"),
        spark.createDataFrame([], "word string, penn_tag string"),
        spark.createDataFrame([], "word string, pos string, lemma string"),
    )
    board = spark.createDataFrame(
        [(0, "jazz", "goal"), (1, "live", "live")], "pos int, topic0 string, topic1 string"
    )
    return posts, res, board


def test_topic_lexicon(inputs):
    posts, res, board = inputs
    lexicon = lx.topic_lexicon(lx.tag_word_counts(posts, res), board)
    got = {(r["topic_id"], r["word"]): r["frequency"] for r in lexicon.collect()}
    assert got == {
        (0, "great"): 1, (0, "guitar"): 3, (0, "jazz"): 1, (0, "live"): 1, (0, "solo"): 1,
        (1, "goal"): 2, (1, "great"): 1, (1, "guitar"): 1, (1, "live"): 1, (1, "match"): 1,
    }


def test_repeated_lexicon_rows_add_up(spark):
    lexicon = spark.createDataFrame(
        [(0, "a", 2), (0, "a", 2), (1, "A", 5)], "topic_num int, word string, frequency long"
    )
    got = {(r["topic_id"], r["word"]): (r["frequency"], r["pieces"]) for r in lx.merge_lexicons(lexicon).collect()}
    assert got == {(0, "a"): (4, 2), (1, "A"): (5, 1)}


def test_board_match_against_brute_force(spark):
    board = spark.createDataFrame(
        [(0, "a", "c", "e"), (1, "b", "d", "a"), (2, "x", "c", "e")],
        "pos int, topic0 string, topic1 string, topic2 string",
    )
    trained = spark.createDataFrame(
        [(0, "a"), (0, "b"), (0, "x"), (1, "c"), (1, "d"), (2, "zzz"), (3, "e"), (3, "a")],
        "topic_id int, tag string",
    )
    got = {r["topic_id"]: (r["published_id"], r["shared"], round(r["jaccard"], 9))
           for r in lx.board_match(trained, board).collect()}
    cols = {}
    for row in board.collect():
        for k in range(3):
            cols.setdefault(k, set()).add(row[f"topic{k}"])
    mine = {}
    for t, tag in [(0, "a"), (0, "b"), (0, "x"), (1, "c"), (1, "d"), (2, "zzz"), (3, "e"), (3, "a")]:
        mine.setdefault(t, set()).add(tag)
    want = {}
    for t, tags in mine.items():
        scored = [(len(tags & p) / len(tags | p), -k, len(tags & p)) for k, p in cols.items() if tags & p]
        if scored:
            j, negk, n = max(scored)
            want[t] = (-negk, n, round(j, 9))
    assert got == want
