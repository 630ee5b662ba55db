"""Trends and back-tests against result SQL; freshly trained topics on held-out posts."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tagwise.operators import lexicon as lx
from tagwise.operators.topic_model import TopicModelConfig
from tagwise.plans import model_jobs, trend_jobs, trend_sql

from conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["daily_topic_trends", "backtest_keywords"])
def test_matches_result_sql(spark, name, folder):
    sql = {"daily_topic_trends": trend_sql.DAILY_TRENDS, "backtest_keywords": trend_sql.KEYWORD_BACKTEST}[name]
    assert_same_rows(getattr(trend_jobs, name)(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_trends_shuffle_posts_once(spark):
    plan = trend_jobs.daily_topic_trends(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # Posts by id, then only counts: by day, topic and author, and by day and topic.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Generate" not in plan


def test_purity_of_labelled_posts(spark):
    occurrences = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "c"), (2, "b"), (3, "c"), (3, "a"), (4, "z"), (5, "d")], "post_id long, tag string"
    )
    trained = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (1, "d")], "topic_id int, tag string")
    published = spark.createDataFrame([(7, "a"), (8, "b"), (8, "c"), (9, "a")], "topic_id int, tag string")
    labels = {tuple(row) for row in lx.topic_of_posts(occurrences, trained).collect()}
    assert labels == {(1, 0), (2, 0), (3, 0), (5, 1)}
    # Posts 1 and 3 fall under published topic 7, post 2 under 8, post 5 under none.
    assert [tuple(row) for row in lx.topic_purity(occurrences, trained, published).collect()] == [(0, 3, 7, 2 / 3)]


def test_trained_topics_are_pure_on_posts_the_fit_never_saw(spark):
    rows = model_jobs.topic_model_quality(spark, data_dir("sf0.01")).collect()
    assert sorted(row["topic_id"] for row in rows) == list(range(30))
    posts = sum(row["posts"] for row in rows)
    assert posts >= 500
    assert sum(row["posts"] * row["purity"] for row in rows if row["posts"]) / posts >= 0.45
    for row in rows:
        assert 0 < len(set(row["tags"])) == len(row["tags"]) <= 15
