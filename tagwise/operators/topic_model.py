"""A one-topic-per-post topic model with a background tag distribution.

Each user has a topic mixture, each tagged post one topic ``z``, and each tag
occurrence a switch saying whether it comes from the post's topic or from a
background distribution shared by all posts (the Twitter-LDA model of Zhao et
al., ECIR 2011), fitted by collapsed Gibbs sampling on DataFrames:

* the state is long: one row per tag occurrence (post_id, user_id, position,
  tag, z, topical);
* counts are sparse aggregates folded into one length-K vector per tag and
  per user (``tag_vectors``, ``user_vectors``); only K + 2 totals and the
  numbers of tags and users reach the driver;
* draws are seeded uniforms of (seed, purpose, sweep, post, position), so
  every step is a pure function of its input: replays and recomputation
  after a lost executor give the same result.

Two sweep forms share those pieces:

* the synchronous half-sweeps (``resample_post_topics``,
  ``resample_token_switches``) redraw every post's topic, then every
  occurrence's switch, against the previous state's counts less the
  element's own, entirely with built-in array expressions; posteriors
  (``post_topic_posterior``, ``token_background_probability``) are exact for
  a given state and sum logarithms, so long posts cannot underflow;
* ``fit`` runs approximate distributed Gibbs sampling (AD-LDA, Newman et al.,
  JMLR 2009): users are hashed into shards with all their posts (very active
  ones are split), and each shard is swept in small blocks (topics, then
  switches) against the previous sweep's global counts, which Spark computes
  and sends once per shard. Tag occurrences are dealt to their shards once, as a
  bucketed table; after that only draws, a byte or two each, and counts of tags
  and of split users travel. A chain of draws has no
  built-in expression, which is why this one step runs in Python, on arrays.

A fit stores its draws as Parquet in the shared checkpoint folder after every
sweep, which cuts the lineage (the plan does not grow with the number of sweeps)
and survives the loss of any executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.draws import draw_key, uniform
from tagwise.session import materialize, work_path


@dataclass(frozen=True)
class TopicModelConfig:
    topics: int = 30
    sweeps: int = 20
    alpha: float = 0.01
    beta: float = 0.01
    beta_b: float = 0.01
    gamma: float = 0.01
    seed: int = 42
    top_tags: int = 15
    # Shards of a fitting sweep. None sizes them from the number of tag
    # occurrences, see ``shard_count``.
    shards: int | None = None
    # Compatibility with the original formulas: the switch draw uses the
    # background probability in both branches (so the tag cancels out), the
    # smoothing width is the number of tag occurrences instead of distinct
    # tags, and every topic's tag distribution is normalized by the last
    # topic's total.
    compat: bool = False


@dataclass(frozen=True)
class Totals:
    """Global counts of a state: topical tags per topic, background and
    topical totals, and the number of distinct tags."""

    topic_tokens: list[int]
    background: int
    topical: int
    vocabulary: int
    users: int

    @property
    def tokens(self) -> int:
        return self.background + self.topical

    def width(self, cfg: "TopicModelConfig") -> int:
        """Smoothing width W: distinct tags, or occurrences in compat mode."""
        return self.tokens if cfg.compat else self.vocabulary


def _topic_total(nk: Column, topic: Column, cfg: TopicModelConfig, k: int) -> Column:
    """n_k of a topic, or of the last topic for every topic in compat mode."""
    return F.get(nk, F.lit(k - 1)) if cfg.compat else F.get(nk, topic)


STATE_COLUMNS = ["post_id", "user_id", "position", "tag", "z", "topical"]


def _topics(k: int) -> Column:
    return F.sequence(F.lit(0), F.lit(k - 1))


def _lit_array(values: list[float] | list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def init_assignments(occurrences: DataFrame, cfg: TopicModelConfig) -> DataFrame:
    """Starting state from tag occurrences (post_id, user_id, position, tag):
    topic floor(K u(seed:z:0:post:0)) per post, and a switch that is topical
    when u(seed:x:0:post:position) < 0.5."""
    u_z = uniform(draw_key(cfg.seed, "z", 0, F.col("post_id"), 0))
    u_x = uniform(draw_key(cfg.seed, "x", 0, F.col("post_id"), F.col("position")))
    return occurrences.select(
        "post_id",
        "user_id",
        "position",
        "tag",
        F.floor(F.lit(cfg.topics) * u_z).cast("int").alias("z"),
        (u_x < F.lit(0.5)).alias("topical"),
    )


def totals(
    state: DataFrame, k: int, vocabulary: int | None = None, users: int | None = None
) -> Totals:
    """Collect the K + 2 global counts (and the numbers of distinct tags and
    users when not given; neither changes during a fit)."""
    rows = state.groupBy("z", "topical").agg(F.count(F.lit(1)).alias("n")).collect()
    per_topic = [0] * k
    background = topical = 0
    for r in rows:
        if r["topical"]:
            per_topic[r["z"]] += r["n"]
            topical += r["n"]
        else:
            background += r["n"]
    if vocabulary is None:
        vocabulary = state.select("tag").distinct().count()
    if users is None:
        users = state.select("user_id").distinct().count()
    return Totals(per_topic, background, topical, vocabulary, users)


# Count vectors (one row of K longs per tag or per user) are broadcast when
# rows x K stays under this many cells (64 MB of longs); larger ones shuffle.
VECTOR_BROADCAST_CELLS = 8_000_000


def _maybe_broadcast(df: DataFrame, rows: int, k: int) -> DataFrame:
    """Broadcast a count-vector table whose exact row count is known."""
    return F.broadcast(df) if rows * k <= VECTOR_BROADCAST_CELLS else df


def tag_vectors(state: DataFrame, k: int) -> DataFrame:
    """(tag, nkw array<long> of topical counts per topic, b_w background
    count). Counts are partially aggregated by (tag, z, topical) first, so a
    very common tag brings at most K + 1 entries to its final row."""
    cells = state.groupBy("tag", "z", "topical").agg(F.count(F.lit(1)).alias("n"))
    per_tag = cells.groupBy("tag").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("topical"), F.struct("z", "n")))
        ).alias("_m"),
        F.coalesce(F.sum(F.when(~F.col("topical"), F.col("n"))), F.lit(0)).alias("b_w"),
    )
    vec = F.transform(
        _topics(k), lambda t: F.coalesce(F.try_element_at(F.col("_m"), t), F.lit(0))
    )
    return per_tag.select("tag", vec.alias("nkw"), F.col("b_w").cast("long"))


def user_vectors(state: DataFrame, k: int) -> DataFrame:
    """(user_id, nuk array<long> of posts per topic, d_u tagged posts)."""
    posts = state.where(F.col("position") == 0)
    cells = posts.groupBy("user_id", "z").agg(F.count(F.lit(1)).alias("n"))
    per_user = cells.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("z", "n"))).alias("_m"),
        F.sum("n").alias("d_u"),
    )
    vec = F.transform(
        _topics(k), lambda t: F.coalesce(F.try_element_at(F.col("_m"), t), F.lit(0))
    )
    return per_user.select("user_id", vec.alias("nuk"), F.col("d_u").cast("long"))


def assignment_counts(state: DataFrame) -> DataFrame:
    """Sparse count tables of a state in one long table: kind 'user_topic'
    (user_id, topic_id, n posts), 'topic_tag' (topic_id, tag, n topical
    occurrences) and 'background_tag' (tag, n background occurrences)."""
    posts = state.where(F.col("position") == 0)
    user_topic = posts.groupBy("user_id", F.col("z").alias("topic_id")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        F.lit("user_topic").alias("kind"), "user_id", "topic_id",
        F.lit(None).cast("string").alias("tag"), "n",
    )
    topic_tag = state.where("topical").groupBy(F.col("z").alias("topic_id"), "tag").agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        F.lit("topic_tag").alias("kind"), F.lit(None).cast("string").alias("user_id"),
        "topic_id", "tag", "n",
    )
    background = state.where(~F.col("topical")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        F.lit("background_tag").alias("kind"), F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("int").alias("topic_id"), "tag", "n",
    )
    return user_topic.unionByName(topic_tag).unionByName(background)


def user_topic_mix(state: DataFrame, cfg: TopicModelConfig) -> DataFrame:
    """theta(u, k) = (n_uk + alpha) / (D_u + K alpha) for every user with a
    tagged post and every topic."""
    k = cfg.topics
    uv = user_vectors(state, k)
    return uv.select(
        "user_id",
        F.posexplode(
            F.transform(
                "nuk",
                lambda n: (n + F.lit(cfg.alpha)) / (F.col("d_u") + F.lit(k * cfg.alpha)),
            )
        ).alias("topic_id", "theta"),
    ).withColumn("topic_id", F.col("topic_id").cast("int"))


def topic_tag_probs(state: DataFrame, cfg: TopicModelConfig, tot: Totals | None = None) -> DataFrame:
    """phi(k, w) = (n_kw + beta) / (n_k + V beta), each topic normalized by
    its own total, for every topic and distinct tag."""
    k = cfg.topics
    tot = tot or totals(state, k)
    nk = _lit_array(tot.topic_tokens)
    vb = tot.width(cfg) * cfg.beta
    tv = tag_vectors(state, k)
    phis = F.transform(
        _topics(k),
        lambda t: (F.get("nkw", t) + F.lit(cfg.beta))
        / (_topic_total(nk, t, cfg, k) + F.lit(vb)),
    )
    return tv.select("tag", F.posexplode(phis).alias("topic_id", "phi")).select(
        F.col("topic_id").cast("int"), "tag", "phi"
    )


def background_tag_probs(state: DataFrame, cfg: TopicModelConfig, tot: Totals | None = None) -> DataFrame:
    """phi_b(w) = (b_w + beta_b) / (n_B + V beta_b) for every distinct tag."""
    tot = tot or totals(state, cfg.topics)
    denom = tot.background + tot.width(cfg) * cfg.beta_b
    return state.groupBy("tag").agg(
        ((F.count_if(~F.col("topical")) + F.lit(cfg.beta_b)) / F.lit(denom)).alias("phi_b")
    )


def background_share(state: DataFrame, cfg: TopicModelConfig) -> DataFrame:
    """One row: background = (n_B + gamma) / (N + 2 gamma), topical = 1 -
    background, and the two token counts. Always doubles."""
    agg = state.agg(
        F.count_if(~F.col("topical")).alias("background_tokens"),
        F.count(F.lit(1)).alias("tokens"),
    )
    bg = (F.col("background_tokens") + F.lit(cfg.gamma)) / (
        F.col("tokens") + F.lit(2 * cfg.gamma)
    )
    return agg.select(
        bg.alias("background"),
        (F.lit(1.0) - bg).alias("topical"),
        F.col("background_tokens").cast("long"),
        F.col("tokens").cast("long"),
    )


def top_topic_tags(
    state: DataFrame,
    vocabulary: DataFrame,
    cfg: TopicModelConfig,
    n: int | None = None,
    tot: Totals | None = None,
) -> DataFrame:
    """Each topic's min(n, V) tags with the most topical occurrences, ties by
    vocabulary id, with phi. Thin topics are padded with zero-count tags in
    vocabulary order: the first n vocabulary tags are candidates for every
    topic, which is always enough padding."""
    k = cfg.topics
    n = n or cfg.top_tags
    tot = tot or totals(state, k)
    counts = state.where("topical").groupBy(F.col("z").alias("topic_id"), "tag").agg(
        F.count(F.lit(1)).alias("n_kw")
    )
    counts = counts.join(vocabulary, "tag", "inner")
    pad = vocabulary.where(F.col("word_id") < n).select(
        F.explode(_topics(k)).alias("topic_id"), "tag", "word_id", F.lit(0).cast("long").alias("n_kw")
    )
    cands = counts.unionByName(pad).groupBy("topic_id", "tag", "word_id").agg(
        F.max("n_kw").alias("n_kw")
    )
    order = Window.partitionBy("topic_id").orderBy(F.desc("n_kw"), "word_id")
    nk = _lit_array(tot.topic_tokens)
    phi = (F.col("n_kw") + F.lit(cfg.beta)) / (
        _topic_total(nk, F.col("topic_id"), cfg, k) + F.lit(tot.width(cfg) * cfg.beta)
    )
    return (
        cands.withColumn("tag_rank", F.row_number().over(order).cast("int"))
        .where(F.col("tag_rank") <= n)
        .select(F.col("topic_id").cast("int"), "tag_rank", "tag", phi.alias("phi"))
    )


def post_log_posterior(state: DataFrame, cfg: TopicModelConfig, tot: Totals) -> DataFrame:
    """(post_id, user_id, z, logp array<double>): each tagged post's
    unnormalized log posterior over topics with its own counts left out:

    p(k) ~ (n_uk + a) / (D_u - 1 + K a) * prod_i (n_k,w_i + b + j_i) / (n_k + V b + i)

    over the post's topical tags i in position order, j_i being the number of
    earlier topical occurrences of the same tag in the post."""
    k = cfg.topics
    a, b = cfg.alpha, cfg.beta
    vb = tot.width(cfg) * b
    nk = _lit_array(tot.topic_tokens)

    tv = _maybe_broadcast(tag_vectors(state, k).select("tag", "nkw"), tot.vocabulary, k)
    uv = _maybe_broadcast(user_vectors(state, k), tot.users, k)
    same_tag = Window.partitionBy("post_id", "tag")
    topical = (
        state.where("topical")
        .withColumn("j", F.row_number().over(same_tag.orderBy("position")) - 1)
        .withColumn("c", F.count(F.lit(1)).over(same_tag))
    )
    token_terms = topical.join(tv, "tag", "inner").select(
        "post_id",
        "position",
        F.transform(
            _topics(k),
            lambda t: F.log(
                F.get("nkw", t)
                - F.when(t == F.col("z"), F.col("c")).otherwise(F.lit(0))
                + F.lit(b)
                + F.col("j")
            ),
        ).alias("terms"),
    )
    zeros = F.array_repeat(F.lit(0.0), k)
    per_post = token_terms.groupBy("post_id").agg(
        F.aggregate(
            F.transform(
                F.sort_array(F.collect_list(F.struct("position", "terms"))), lambda s: s["terms"]
            ),
            zeros,
            lambda acc, x: F.zip_with(acc, x, lambda p, q: p + q),
        ).alias("tsum"),
        F.count(F.lit(1)).alias("t_d"),
    )
    posts = state.where(F.col("position") == 0).select("post_id", "user_id", "z")
    joined = posts.join(per_post, "post_id", "left").join(uv, "user_id", "inner")
    t_d = F.coalesce(F.col("t_d"), F.lit(0))
    tsum = F.coalesce(F.col("tsum"), zeros)

    def denominator(t: Column) -> Column:
        nk_less = F.get(nk, t) - F.when(t == F.col("z"), t_d).otherwise(F.lit(0))
        return F.when(
            t_d > 0,
            F.aggregate(
                F.sequence(F.lit(0), t_d - 1),
                F.lit(0.0),
                lambda acc, i: acc + F.log(nk_less + F.lit(vb) + i),
            ),
        ).otherwise(F.lit(0.0))

    def log_p(t: Column) -> Column:
        own = F.when(t == F.col("z"), F.lit(1)).otherwise(F.lit(0))
        user = F.log(F.get("nuk", t) - own + F.lit(a)) - F.log(
            F.col("d_u") - 1 + F.lit(k * a)
        )
        return user + F.get(tsum, t) - denominator(t)

    return joined.select("post_id", "user_id", "z", F.transform(_topics(k), log_p).alias("logp"))


def _with_probabilities(lp: DataFrame, k: int) -> DataFrame:
    """Add ``p``, the normalized posterior, to rows with ``logp``.

    Lambdas here see only their own arguments: a column used inside a lambda
    is evaluated once per element, and Catalyst may inline the expensive
    ``logp`` into such a column use. Per-row scalars enter through
    ``array_repeat`` and ``zip_with`` instead."""
    top = F.array_repeat(F.array_max("logp"), k)
    e = F.zip_with("logp", top, lambda x, m: F.exp(x - m))
    with_e = lp.withColumn("_e", e)
    total = F.array_repeat(F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x), k)
    return with_e.withColumn("p", F.zip_with("_e", total, lambda x, t: x / t)).drop("_e")


def post_topic_posterior(state: DataFrame, cfg: TopicModelConfig, tot: Totals | None = None) -> DataFrame:
    """(post_id, topic_id, p): each tagged post's topic posterior given all
    other posts' assignments."""
    tot = tot or totals(state, cfg.topics)
    probs = _with_probabilities(post_log_posterior(state, cfg, tot), cfg.topics)
    return probs.select("post_id", F.posexplode_outer("p").alias("topic_id", "p")).select(
        "post_id", F.col("topic_id").cast("int"), "p"
    )


def resample_post_topics(
    state: DataFrame,
    cfg: TopicModelConfig,
    sweep: int,
    tot: Totals | None = None,
) -> DataFrame:
    """Redraw every post's topic from its posterior: the first topic whose
    cumulative probability reaches u(seed:z:sweep:post:0), or the last topic
    if rounding leaves none. Returns the state with the new z."""
    k = cfg.topics
    tot = tot or totals(state, k)
    probs = _with_probabilities(post_log_posterior(state, cfg, tot), k)
    u = uniform(draw_key(cfg.seed, "z", sweep, F.col("post_id"), 0))
    # The first topic whose running sum reaches u is the number of running
    # sums still below u; one pass carries (u, running sum, topics below u).
    below = F.aggregate(
        "p",
        F.struct(u.alias("u"), F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda acc, x: F.struct(
            acc["u"].alias("u"),
            (acc["s"] + x).alias("s"),
            (acc["n"] + F.when(acc["s"] + x < acc["u"], 1).otherwise(0)).alias("n"),
        ),
    )["n"]
    new_z = F.least(below, F.lit(k - 1)).cast("int")
    draws = probs.select("post_id", new_z.alias("z"))
    return state.drop("z").join(draws, "post_id", "inner").select(*STATE_COLUMNS)


def token_background_probability(
    state: DataFrame, cfg: TopicModelConfig, tot: Totals | None = None
) -> DataFrame:
    """(post_id, position, tag, z, topical, p_background) for every tag
    occurrence, counts leaving the occurrence itself out:

    pb = (b_w + bb) / (n_B + V bb), pt = (n_zw + b) / (n_z + V b),
    p0 = (n_B + g) pb, p1 = (n_T + g) pt, p_background = p0 / (p0 + p1)."""
    k = cfg.topics
    tot = tot or totals(state, k)
    v = tot.width(cfg)
    nk = _lit_array(tot.topic_tokens)
    tv = _maybe_broadcast(tag_vectors(state, k), tot.vocabulary, k)
    rows = state.join(tv, "tag", "inner")
    is_t = F.col("topical")
    one_t = F.when(is_t, F.lit(1)).otherwise(F.lit(0))
    one_b = F.lit(1) - one_t
    n_zw = F.get("nkw", F.col("z")) - one_t
    n_z = F.get(nk, F.col("z")) - one_t
    n_t = F.lit(tot.topical) - one_t
    b_w = F.col("b_w") - one_b
    n_b = F.lit(tot.background) - one_b
    pb = (b_w + F.lit(cfg.beta_b)) / (n_b + F.lit(v * cfg.beta_b))
    pt = (n_zw + F.lit(cfg.beta)) / (n_z + F.lit(v * cfg.beta))
    p0 = (n_b + F.lit(cfg.gamma)) * pb
    p1 = (n_t + F.lit(cfg.gamma)) * (pb if cfg.compat else pt)
    return rows.select(*STATE_COLUMNS, (p0 / (p0 + p1)).alias("p_background"))


def resample_token_switches(
    state: DataFrame, cfg: TopicModelConfig, sweep: int, tot: Totals | None = None
) -> DataFrame:
    """Redraw every occurrence's switch: background when
    u(seed:x:sweep:post:position) <= p_background. Returns the new state."""
    probs = token_background_probability(state, cfg, tot)
    u = uniform(draw_key(cfg.seed, "x", sweep, F.col("post_id"), F.col("position")))
    return probs.select(
        "post_id", "user_id", "position", "tag", "z", (u > F.col("p_background")).alias("topical")
    )


# Tag occurrences per fitting shard. Small corpora get shards of SHARD_ROWS, so
# that they spread over many tasks. Beyond MANY_SHARDS, shards grow with the
# corpus up to MOST_ROWS, as every shard needs the counts of all its tags.
SHARD_ROWS = 8_000
MANY_SHARDS = 64
MOST_ROWS = 1_000_000


def shard_count(cfg: TopicModelConfig, tokens: int) -> int:
    """Shards of a fitting sweep: ``cfg.shards`` if set, else from the number
    of tag occurrences alone. Topics depend on the shards, so the cluster's
    size must not decide them."""
    if cfg.shards:
        return int(cfg.shards)
    return max(1, min(-(-tokens // SHARD_ROWS), MANY_SHARDS), -(-tokens // MOST_ROWS))


# What a shard hands on after a sweep: a row (kind 'drawn') with its own topics and
# switches, and its counts of each tag ('tag'), of all tags ('all') and of each user
# whose posts are dealt out ('user'), as lists of topics and numbers. Topic -1
# stands for the background.
SHARD_SCHEMA = "shard int, kind string, key string, z array<int>, n array<long>, drawn binary"
# Blocks that a shard's posts, and its tag occurrences, are drawn in. Those of one
# block see each other's counts as they were before it, as shards see those of
# other shards, so a block must be a small part of the corpus.
BLOCKS = 100


def _count_matrix(rows: pa.Table, topics: int) -> np.ndarray:
    """One row of counts for each tag or user of a shard: a column per topic, then
    one for the background."""
    z, n = rows["z"].combine_chunks(), rows["n"].combine_chunks()
    matrix = np.zeros((len(rows), topics + 1))
    matrix[np.repeat(np.arange(len(rows)), pc.list_value_length(z)), z.flatten()] = n.flatten()
    return matrix


def _count_rows(kind: str, keys: pa.Array, owner: np.ndarray, topic: np.ndarray, topics: int) -> pa.Table:
    """The rows that ``_count_matrix`` reads, from the owner and topic of each
    counted element."""
    cells = np.bincount(owner * (topics + 1) + topic, minlength=len(keys) * (topics + 1))
    row, column = np.nonzero(cells.reshape(len(keys), topics + 1))
    ends = pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=len(keys)))], pa.int32())
    lists = [np.where(column == topics, -1, column).astype(np.int32), cells[cells > 0]]
    z, n = (pa.ListArray.from_arrays(ends, pa.array(values)) for values in lists)
    return pa.table({"kind": pa.array([kind] * len(keys)), "key": keys, "z": z, "n": n})


def _in_order(posts: pa.Table) -> pa.Table:
    """A shard's tag occurrences by their place, which goes from 1."""
    order = np.empty(len(posts), int)
    order[posts["place"].to_numpy() - 1] = np.arange(len(posts))
    return posts.take(pa.array(order)).combine_chunks()


def _handed_on(posts: pa.Table, z: np.ndarray, topical: np.ndarray, topics: int) -> pa.Table:
    """The rows of ``SHARD_SCHEMA`` for a shard with these topics and switches."""
    tags, dealt = posts["tag"].unique(), posts.filter(pc.and_(posts["split"], pc.equal(posts["position"], 0)))
    counted = np.where(topical, z, topics)
    tag = pc.index_in(posts["tag"], tags).to_numpy()
    users = dealt["user_id"].unique()
    their = z[posts["split"].to_numpy() & (posts["position"].to_numpy() == 0)]
    drawn = (2 * z + topical).astype(np.min_scalar_type(2 * topics)).tobytes()
    rows = pa.concat_tables(
        [
            _count_rows("tag", tags, tag, counted, topics),
            _count_rows("all", pa.array([""]), np.zeros(len(z), int), counted, topics),
            _count_rows("user", users, pc.index_in(dealt["user_id"], users).to_numpy(), their, topics),
            pa.table({"kind": ["drawn"], "key": [""]}),
        ],
        promote_options="default",
    )
    rows = rows.append_column("drawn", pa.array([None] * (len(rows) - 1) + [drawn], pa.binary()))
    return rows.add_column(0, "shard", pa.array(np.full(len(rows), posts["shard"][0].as_py(), np.int32)))


def _drawn(rows: pa.Table, topics: int) -> tuple[np.ndarray, np.ndarray]:
    """The topics and switches that a shard handed on."""
    drawn = rows.filter(pc.equal(rows["kind"], "drawn"))["drawn"][0].as_py()
    both = np.frombuffer(drawn, np.min_scalar_type(2 * topics)).astype(int)
    return both // 2, both % 2 == 1


def _ranks(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, the number of earlier ones in its group, and of all."""
    order = np.argsort(groups, kind="stable")
    _, starts, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    ranks, counts = np.empty((2, len(groups)), int)
    ranks[order] = np.arange(len(groups)) - np.repeat(starts, sizes)
    counts[order] = np.repeat(sizes, sizes)
    return ranks, counts


def _add(counts: np.ndarray, at: np.ndarray | tuple, change: np.ndarray | int) -> None:
    """Add ``change`` to the counts at these places, as often as they are named.

    Places go as single numbers and changes as an array, for which numpy is several
    times faster."""
    flat = np.ravel_multi_index(at, counts.shape) if isinstance(at, tuple) else at
    np.add.at(counts.reshape(-1), flat, np.broadcast_to(change, flat.shape).astype(counts.dtype))


def _shard_sweeper(cfg: TopicModelConfig, width: int):
    """A function that runs one Gibbs sweep over one shard: every post's topic in
    post_id order, then every occurrence's switch, block by block, each block
    against counts that already include the shard's earlier blocks. Counts of
    other shards are those of the previous sweep (AD-LDA, Newman et al., JMLR
    2009). Its inputs are the shard's tag occurrences and, in the form of
    ``SHARD_SCHEMA``, what it handed on itself and the counts over all shards."""
    k_topics = int(cfg.topics)
    a, b, bb, g = float(cfg.alpha), float(cfg.beta), float(cfg.beta_b), float(cfg.gamma)
    v = float(width)

    def sweep(state: pa.Table, counts: pa.Table) -> pa.Table:
        state = _in_order(state)
        by_tag = counts.filter(pc.equal(counts["kind"], "tag"))
        by_user = counts.filter(pc.equal(counts["kind"], "user"))
        every = counts.filter(pc.equal(counts["kind"], "all"))
        tag = pc.index_in(state["tag"], by_tag["key"].combine_chunks()).to_numpy()
        users = state["user_id"].unique()
        user = pc.index_in(state["user_id"], users).to_numpy()
        nkw, bw = np.split(_count_matrix(by_tag, k_topics), [k_topics], axis=1)
        nkw, bw = nkw.copy(), bw[:, 0].copy()
        z, topical = _drawn(counts, k_topics)
        u_z, u_x = state["u_z"].to_numpy(), state["u_x"].to_numpy()
        *nk, n_b = _count_matrix(every, k_topics)[0]
        nk = np.array(nk)
        n_t = nk.sum()

        ids = state["post_id"].to_numpy()
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        post = np.cumsum(np.r_[False, ids[1:] != ids[:-1]])
        # Topical occurrences: place in the post, and among those of the same tag.
        at = np.flatnonzero(topical)
        place, size = _ranks(post[at])
        same, times = _ranks(post[at] * len(by_tag) + tag[at])
        posts, tags = -(-len(first) // BLOCKS), -(-len(post) // BLOCKS)
        bounds = np.searchsorted(post[at], np.arange(0, len(first) + posts, posts))
        topic = z[first]
        nuk = np.zeros((len(users), k_topics))
        _add(nuk, (user[first], topic), 1)
        nuk[pc.index_in(by_user["key"], users).to_numpy()] = _count_matrix(by_user, k_topics)[:, :-1]
        for block, start in enumerate(range(0, len(first), posts)):
            old, who = topic[start : start + posts], user[first[start : start + posts]]
            each = np.arange(len(old))
            own = nuk[who]
            own[each, old] -= 1
            log_p = np.log(own + a)
            part = slice(bounds[block], bounds[block + 1])
            word, owner = tag[at[part]], post[at[part]] - start
            if len(word):
                row, mine = np.arange(len(word)), old[owner]
                with_tag = nkw[word]
                with_tag[row, mine] -= times[part]
                # The totals differ only by place, except for a post's present topic.
                with_any = np.log(nk + v * b + np.arange(place[part].max() + 1)[:, None])[place[part]]
                with_any[row, mine] = np.log(nk[mine] - size[part] + v * b + place[part])
                terms = np.log(with_tag + b + same[part, None]) - with_any
                begins = np.flatnonzero(place[part] == 0)
                log_p[owner[begins]] += np.add.reduceat(terms, begins)
            p = np.cumsum(np.exp(log_p - log_p.max(axis=1, keepdims=True)), axis=1)
            drawn = u_z[first[start : start + posts]]
            new = np.minimum((p < drawn[:, None] * p[:, -1:]).sum(axis=1), k_topics - 1)
            for change, topics in ((-1, old), (1, new)):
                _add(nuk, (who, topics), change)
                _add(nkw, (word, topics[owner]), change)
                _add(nk, topics[owner], change)
            topic[start : start + posts] = new

        z = topic[post]
        topical = topical.astype(int)
        for start in range(0, len(z), tags):
            part = slice(start, start + tags)
            word, k, x = tag[part], z[part], topical[part]
            p_b = (bw[word] - (1 - x) + bb) / (n_b - (1 - x) + v * bb)
            p_t = p_b if cfg.compat else (nkw[word, k] - x + b) / (nk[k] - x + v * b)
            p0, p1 = (n_b - (1 - x) + g) * p_b, (n_t - x + g) * p_t
            new = (u_x[part] > p0 / (p0 + p1)).astype(int)
            _add(nkw, (word, k), new - x)
            _add(nk, k, new - x)
            _add(bw, word, x - new)
            n_t, n_b = n_t + (new - x).sum(), n_b - (new - x).sum()
            topical[part] = new
        return _handed_on(state, z, topical == 1, k_topics)

    return sweep


def deal_users(state: DataFrame, shards: int, tokens: int) -> DataFrame:
    """Add ``shard``, the same for all posts of a user, and ``split``: whether the
    user has so many of the ``tokens`` tag occurrences that the posts are dealt
    one by one instead. There are fewer than 4 such users per shard."""
    active = state.groupBy("user_id").count().where(F.col("count") * 4 * shards > tokens)
    active = active.select("user_id", F.lit(True).alias("split"))
    dealt = state.join(F.broadcast(active), "user_id", "left").withColumn("split", F.coalesce("split", F.lit(False)))
    key = F.when(F.col("split"), F.xxhash64("post_id")).otherwise(F.xxhash64("user_id"))
    return dealt.select(*STATE_COLUMNS, F.pmod(key, F.lit(shards)).cast("int").alias("shard"), "split")


@contextmanager
def stored_shards(state: DataFrame, shards: int) -> Iterator[DataFrame]:
    """A state with the columns of ``deal_users``, stored by shard for as long as the
    context lasts, with each occurrence's ``place`` in its shard.

    It is a bucketed table, as Spark reads only those back without a shuffle. The
    table's files stay in the checkpoint folder."""
    spark = state.sparkSession
    path = work_path(spark, "topic-shards")
    name = "topic_shards_" + path[-32:]
    order = [F.col(c).asc_nulls_last() for c in ("post_id", "position", "user_id", "tag")]
    placed = state.repartition(shards, "shard").withColumn(
        "place", F.row_number().over(Window.partitionBy("shard").orderBy(*order))
    )
    try:
        placed.write.bucketBy(shards, "shard").saveAsTable(name, format="parquet", path=path)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def sharded_sweep(
    state: DataFrame, handed_on: DataFrame, members: DataFrame, cfg: TopicModelConfig, sweep: int, shards: int, width: int
) -> DataFrame:
    """One fitting sweep over ``stored_shards``. ``handed_on`` has the rows of the
    previous sweep (``SHARD_SCHEMA``), whose successors are returned; only they
    travel. ``members`` (kind, key, shards) tells which shards need which counts, and
    ``width`` comes from ``Totals.width``."""
    cell = F.explode(F.arrays_zip("z", "n")).alias("cell")
    counts = (
        handed_on.where("kind != 'drawn'")
        .select("kind", "key", cell)
        .groupBy("kind", "key", "cell.z")
        .agg(F.sum("cell.n").alias("n"))
        .groupBy("kind", "key")
        .agg(F.collect_list(F.struct("z", "n")).alias("c"))
        .join(members, ["kind", "key"])
        .select(F.explode("shards").alias("shard"), "kind", "key", "c.z", "c.n", F.lit(None).cast("binary").alias("drawn"))
    )
    # A post's topic is drawn once, at its first tag.
    u_z = F.when(F.col("position") == 0, uniform(draw_key(cfg.seed, "z", sweep, F.col("post_id"), 0)))
    u_x = uniform(draw_key(cfg.seed, "x", sweep, F.col("post_id"), F.col("position")))
    rows = state.drop("z", "topical").withColumns({"u_z": u_z, "u_x": u_x})
    needed = counts.unionByName(handed_on.where("kind = 'drawn'")).repartition(shards, "shard")
    return (
        rows.groupBy("shard")
        .cogroup(needed.groupBy("shard"))
        .applyInArrow(_shard_sweeper(cfg, width), SHARD_SCHEMA)
    )


def resume(state: DataFrame, cfg: TopicModelConfig, sweeps_before: int = 0) -> DataFrame:
    """Run ``cfg.sweeps`` more sweeps from a state and return the new one.

    Each sweep redraws topics, then switches, within shards of users against the
    previous sweep's global counts, and stores them. The tag occurrences themselves
    are dealt to their shards once. Draws are seeded by (seed, purpose, sweep, post,
    position), where sweeps are numbered on from ``sweeps_before``."""
    state, _ = materialize(state, "topic-state")
    tokens = state.count()
    width = tokens if cfg.compat else state.select("tag").distinct().count()
    shards, topics = shard_count(cfg, tokens), int(cfg.topics)

    def begin(posts: pa.Table) -> pa.Table:
        posts = _in_order(posts)
        return _handed_on(posts, posts["z"].to_numpy().astype(int), posts["topical"].to_numpy(), topics)

    def end(posts: pa.Table, rows: pa.Table) -> pa.Table:
        posts, (z, topical) = _in_order(posts), _drawn(rows, topics)
        posts = posts.select(["post_id", "user_id", "position", "tag"])
        return posts.append_column("z", pa.array(z, pa.int32())).append_column("topical", pa.array(topical))

    with stored_shards(deal_users(state, shards, tokens), shards) as dealt:
        handed_on, _ = materialize(dealt.groupBy("shard").applyInArrow(begin, SHARD_SCHEMA), "topic-draws")
        members = handed_on.where("kind != 'drawn'").groupBy("kind", "key").agg(F.collect_set("shard").alias("shards"))
        members, _ = materialize(members, "shard-members")
        for sweep in range(sweeps_before + 1, sweeps_before + cfg.sweeps + 1):
            swept = sharded_sweep(dealt, handed_on, members, cfg, sweep, shards, width)
            handed_on, _ = materialize(swept, "topic-draws")
        drawn = handed_on.where("kind = 'drawn'").repartition(shards, "shard")
        schema = "post_id long, user_id string, position int, tag string, z int, topical boolean"
        final = dealt.drop("z", "topical").groupBy("shard").cogroup(drawn.groupBy("shard")).applyInArrow(end, schema)
        return materialize(final, "topic-state")[0]


def fit(occurrences: DataFrame, cfg: TopicModelConfig) -> DataFrame:
    """Run ``cfg.sweeps`` sweeps from the seeded start and return the final state
    (post_id, user_id, position, tag, z, topical). It depends only on the input,
    configuration and shard count."""
    return resume(init_assignments(occurrences, cfg), cfg)
