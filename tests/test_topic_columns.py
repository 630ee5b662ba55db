"""Boards of any number of topics, shards that ignore the cluster, folder streams."""

import numpy as np
import pytest

from tagwise.operators import topic_model as tm
from tagwise.operators.lexicon import topic_tags
from tagwise.sources.tables import read_table
from tagwise.streaming import jobs

from conftest import data_dir


@pytest.mark.parametrize("topics", [5, 40])
def test_board_has_the_topics_of_its_file(spark, tmp_path, topics):
    row = (0, *[f"tag{k}" for k in range(topics)])
    names = "pos int, " + ", ".join(f"topic{k} string" for k in range(topics))
    spark.createDataFrame([row], names).write.parquet(f"{tmp_path}/topic_board.parquet")
    tags = topic_tags(read_table(spark, str(tmp_path), "topic_board")).collect()
    assert sorted((r["topic_id"], r["tag"]) for r in tags) == sorted((k, f"tag{k}") for k in range(topics))


def test_shards_follow_the_data():
    cfg = tm.TopicModelConfig()
    assert tm.shard_count(cfg, 0) == 1
    assert tm.shard_count(cfg, 80_000) == 10
    assert tm.shard_count(cfg, 5_000_000_000) == 5_000
    # Every shard needs the counts of its tags, so shards grow before their number.
    assert tm.shard_count(cfg, 12_000_000) == 64
    assert tm.shard_count(tm.TopicModelConfig(shards=3), 80_000) == 3


def test_a_users_posts_share_a_shard(spark):
    """Only users with too many posts for a shard are split."""
    rows = [(n, "busy" if n % 2 else f"u{n % 20}", 0, "tag", 0, True) for n in range(400)]
    state = spark.createDataFrame(rows, "post_id long, user_id string, position int, tag string, z int, topical boolean")
    dealt = tm.deal_users(state, 4, 400).select("user_id", "shard", "split").distinct().collect()
    assert {r["user_id"] for r in dealt if r["split"]} == {"busy"}
    assert sum(r["user_id"] != "busy" for r in dealt) == 10
    assert sum(r["user_id"] == "busy" for r in dealt) == 4


def test_stream_table_may_be_a_folder(spark, tmp_path):
    source = data_dir("sf0.001")
    lines = read_table(spark, source, "status_stream")
    lines.repartition(3).write.parquet(f"{tmp_path}/status_stream.parquet")
    for job in (jobs.stream_tag_words, jobs.ingest_status_stream):
        whole, parts = job(spark, source), job(spark, str(tmp_path))
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).isEmpty()


def test_a_sweep_leaves_tag_occurrences_in_their_shards(spark):
    cfg = tm.TopicModelConfig(topics=3)
    occurrences = spark.range(40).selectExpr("id AS post_id", "string(id % 7) AS user_id", "0 AS position", "'tea' AS tag")
    before = spark.catalog.listTables()
    with tm.stored_shards(tm.deal_users(tm.init_assignments(occurrences, cfg), 4, 40), 4) as dealt:
        nothing = spark.createDataFrame([], tm.SHARD_SCHEMA)
        members = spark.createDataFrame([], "kind string, key string, shards array<int>")
        sweep = tm.sharded_sweep(dealt, nothing, members, cfg, 1, 4, 1)
        plan = sweep._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan
        # A shuffle of the occurrences would stand between the scan and the sweep.
        above = plan[: plan.index("Bucketed: true")].splitlines()
        assert not any("Exchange" in line for line in above)
    assert spark.catalog.listTables() == before


def test_counts_change_as_often_as_their_place_is_named():
    counts, totals = np.zeros((2, 3)), np.ones(2)
    tm._add(counts, (np.array([1, 1, 0]), np.array([2, 2, 0])), 1)
    tm._add(totals, np.array([1, 1]), np.array([-1, 3]))
    assert counts.tolist() == [[1, 0, 0], [0, 0, 2]] and totals.tolist() == [1, 3]
