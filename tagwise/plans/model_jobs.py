"""Topic-model jobs: the seeded starting state, its estimates, posteriors,
half-sweeps, full fits and published top tags.

Jobs over "the starting state" use the defaults: 30 topics, seed 42, all
priors 0.01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as cp
from tagwise.operators import lexicon as lx
from tagwise.operators import topic_model as tm
from tagwise.operators.topic_model import TopicModelConfig
from tagwise.operators.words import WordResources
from tagwise.session import checkpoint_root, materialize, work_path
from tagwise.sources import files
from tagwise.sources.posts import read_clean_posts
from tagwise.sources.tables import read_table

DEFAULT = TopicModelConfig()
# The scheduled refit: a smaller model, refitted often, publishing more tags.
SMALL = TopicModelConfig(topics=5, sweeps=5, top_tags=30)
# One post in so many is kept from a fit that is then judged on it.
HOLD_OUT = 5


def occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences of the clean corpus's tagged posts."""
    posts = read_clean_posts(spark, data_dir, ["post_id", "user_id", "text"])
    return cp.tag_occurrences(cp.tagged_posts(posts))


def start_state(spark: SparkSession, data_dir: str, cfg: TopicModelConfig = DEFAULT) -> DataFrame:
    """The seeded starting state, written once to the shared checkpoint
    folder: the estimates below read it several times (counts, totals,
    vocabulary size), and re-deriving it from the raw corpus each time would
    repeat the scan, de-duplication and hashtag extraction."""
    checkpoint_root(spark)
    return tm.init_assignments(occurrences(spark, data_dir), cfg).checkpoint(eager=True)


def init_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded starting state, one row per tag occurrence."""
    return start_state(spark, data_dir)


def assignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tables of the starting state."""
    return tm.assignment_counts(start_state(spark, data_dir))


def user_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's topic mixture in the starting state."""
    return tm.user_topic_mix(start_state(spark, data_dir), DEFAULT)


def topic_tag_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's tag distribution in the starting state."""
    return tm.topic_tag_probs(start_state(spark, data_dir), DEFAULT)


def background_tag_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The background tag distribution in the starting state."""
    return tm.background_tag_probs(start_state(spark, data_dir), DEFAULT)


def background_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background and topical shares of the starting state."""
    return tm.background_share(start_state(spark, data_dir), DEFAULT)


def top_topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's 15 most probable tags in the starting state."""
    state = start_state(spark, data_dir)
    return tm.top_topic_tags(state, cp.build_vocabulary(state), DEFAULT)


def post_topic_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged post's topic posterior against the starting state."""
    return tm.post_topic_posterior(start_state(spark, data_dir), DEFAULT)


def token_background_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag occurrence's background probability in the starting state."""
    probs = tm.token_background_probability(start_state(spark, data_dir), DEFAULT)
    return probs.select("post_id", "position", "tag", "p_background")


def resample_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting state after one topic half-sweep (sweep 1)."""
    return tm.resample_post_topics(start_state(spark, data_dir), DEFAULT, sweep=1)


def resample_token_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state after sweep 1's topic draw and then its switch draw."""
    state = tm.resample_post_topics(start_state(spark, data_dir), DEFAULT, sweep=1)
    return tm.resample_token_switches(state, DEFAULT, sweep=1)


def fit_topic_model(spark: SparkSession, data_dir: str, cfg: TopicModelConfig = DEFAULT) -> DataFrame:
    """The final state after ``cfg.sweeps`` sweeps: per-post topics and
    per-occurrence switches."""
    return tm.fit(occurrences(spark, data_dir), cfg)


def fit_top_tags(occ: DataFrame, cfg: TopicModelConfig = DEFAULT) -> DataFrame:
    """Fit the model and return each topic's top tags (topic_id, tag_rank, tag,
    phi) as stored. The occurrences are read once: the final state holds them."""
    state = tm.fit(occ, cfg)
    return materialize(tm.top_topic_tags(state, cp.build_vocabulary(state), cfg), "topic-top-tags")[0]


def topic_board(top: DataFrame, topics: int) -> DataFrame:
    """Top tags in the form of a published board: pos and a column per topic."""
    board = files.wide_topic_matrix(top, topics)
    names = [F.col(f"Topic{k}").alias(f"topic{k}") for k in range(topics)]
    return board.select(F.col("rank").alias("pos"), *names)


def publish_topics(
    spark: SparkSession, occ: DataFrame, cfg: TopicModelConfig, out_path: str | None = None
) -> DataFrame:
    """Fit, rank each topic's top tags, write them as the wide topic matrix
    CSV and return (topic_id, tag_rank, tag, phi)."""
    top = fit_top_tags(occ, cfg)
    path = out_path or work_path(spark, "topic-matrix")
    files.write_topic_matrix(top, path, cfg.topics)
    return top


def train_topic_model(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit 30 topics with 20 sweeps on all tagged posts and publish each
    topic's 15 top tags."""
    return publish_topics(spark, occurrences(spark, data_dir), DEFAULT, out_path)


def refit_small_topic_model(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """The scheduled refit: 5 topics, 5 sweeps, 30 top tags per topic,
    published as a new model version (a fresh folder per run)."""
    path = out_path or work_path(spark, "topic-model-version")
    top = publish_topics(spark, occurrences(spark, data_dir), SMALL, f"{path}/matrix")
    version = path.rstrip("/").rsplit("/", 1)[-1]
    return top.withColumn("model_version", F.lit(version))


def train_topics(
    spark: SparkSession, data_dir: str, cfg: TopicModelConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """The whole training job: fit the model on the clean corpus's tagged
    posts, rank each topic's top tags, and widen those topics into a lexicon
    of co-occurring content words. Returns (topic_tags, lexicon) with
    topic_tags (topic_id, tag_rank, tag, phi) and lexicon (topic_id, word,
    frequency)."""
    posts = read_clean_posts(spark, data_dir, ["post_id", "user_id", "text"])
    top = fit_top_tags(cp.tag_occurrences(cp.tagged_posts(posts)), cfg)
    tag_words = lx.tag_word_counts(posts, WordResources.read(spark, data_dir))
    return top, lx.topic_lexicon(tag_words, topic_board(top, cfg.topics))


def trained_topic_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon of freshly trained topics (30 topics, 20 sweeps, 15 tags
    each): (topic_id, word, frequency)."""
    return train_topics(spark, data_dir)[1]


def topic_board_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a fresh fit (30 topics, 20 sweeps, 15 tags each) lies from
    the published board: for each trained topic, the published topic sharing
    most of its top tags (Jaccard)."""
    top = fit_top_tags(occurrences(spark, data_dir))
    return lx.board_match(top, read_table(spark, data_dir, "topic_board"))


def topic_model_quality(spark: SparkSession, data_dir: str, cfg: TopicModelConfig = DEFAULT) -> DataFrame:
    """How purely each trained topic's posts fall under one published topic.

    Posts with an id divisible by 5 are held out and the model is fitted on the
    others. Returns (topic_id, tags, posts, board_topic, purity) for every topic;
    see ``lexicon.topic_purity``."""
    occ, _ = materialize(occurrences(spark, data_dir), "tag-occurrences")
    held_out = F.col("post_id") % HOLD_OUT == 0
    top = fit_top_tags(occ.where(~held_out), cfg)
    published = lx.topic_tag_sets(read_table(spark, data_dir, "topic_board"))
    purity = lx.topic_purity(occ.where(held_out), F.broadcast(top.select("topic_id", "tag")), published)
    tags = F.transform(F.sort_array(F.collect_list(F.struct("tag_rank", "tag"))), lambda t: t["tag"])
    topics = spark.range(cfg.topics).select(F.col("id").cast("int").alias("topic_id"))
    return (
        topics.join(top.groupBy("topic_id").agg(tags.alias("tags")), "topic_id", "left")
        .join(purity, "topic_id", "left")
        .select("topic_id", "tags", F.coalesce("posts", F.lit(0).cast("long")).alias("posts"), "board_topic", "purity")
    )
