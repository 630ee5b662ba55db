"""The sampler's formulas on a hand-worked state, its count laws, and
recovery of planted topics."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tagwise.operators import corpus as cp
from tagwise.operators import topic_model as tm

STATE = [
    (1, "u1", 0, "a", 0, True),
    (1, "u1", 1, "a", 0, True),
    (2, "u1", 0, "a", 0, True),
    (2, "u1", 1, "b", 0, False),
    (3, "u2", 0, "c", 1, True),
    (3, "u2", 1, "b", 1, True),
]
HALF = tm.TopicModelConfig(topics=2, alpha=0.5, beta=0.5, beta_b=0.5, gamma=0.5)


@pytest.fixture(scope="module")
def state(spark):
    return spark.createDataFrame(
        STATE, "post_id long, user_id string, position int, tag string, z int, topical boolean"
    )


def close(x, frac):
    return abs(x - float(Fraction(frac))) < 1e-12


def test_posterior_and_switch_probability(state):
    post = {(r["post_id"], r["topic_id"]): r["p"] for r in tm.post_topic_posterior(state, HALF).collect()}
    assert close(post[(1, 0)], "27/28")
    assert close(sum(v for (p, _), v in post.items() if p == 2), "1")
    bg = tm.token_background_probability(state, HALF).where("post_id = 2 AND position = 1").first()
    assert close(bg["p_background"], "3/14")


def test_estimates(state):
    theta = {(r["user_id"], r["topic_id"]): r["theta"] for r in tm.user_topic_mix(state, HALF).collect()}
    assert close(theta[("u1", 0)], "5/6") and close(theta[("u2", 1)], "3/4")
    phi = {(r["topic_id"], r["tag"]): r["phi"] for r in tm.topic_tag_probs(state, HALF).collect()}
    assert close(phi[(0, "a")], "7/9") and close(phi[(1, "b")], "3/7")
    phib = {r["tag"]: r["phi_b"] for r in tm.background_tag_probs(state, HALF).collect()}
    assert close(phib["b"], "3/5") and close(phib["a"], "1/5")
    share = tm.background_share(state, HALF).first()
    assert close(share["background"], "3/14") and close(share["topical"], "11/14")


def planted_corpus(spark, users=24, posts_per_user=12, k=3):
    """Made-up corpus: topic t owns five tags (letters only, since digits end
    a hashtag); a user's posts mostly use the user's topic; some posts add a
    shared background tag."""
    base = spark.range(users * posts_per_user).select(
        F.col("id").alias("post_id"),
        (F.col("id") % users).cast("string").alias("user_id"),
    )
    planted = F.when(F.col("post_id") % 7 == 0, (F.col("user_id").cast("int") + 1) % k).otherwise(
        F.col("user_id").cast("int") % k
    )
    def letters(c):
        return F.translate(c.cast("string"), "0123456789", "abcdefghij")

    def tag(i):
        return F.concat(F.lit("#t"), letters(planted), F.lit("x"), letters((F.col("post_id") + i) % 5))

    text = F.concat_ws(
        " ", tag(0), tag(2), tag(3), F.when(F.col("post_id") % 3 == 0, F.lit("#news"))
    )
    return base.select("post_id", "user_id", text.alias("text"), planted.alias("planted"))


def test_count_laws_and_partition_independence(spark):
    posts = planted_corpus(spark)
    occ = cp.tag_occurrences(cp.tagged_posts(posts))
    cfg = tm.TopicModelConfig(topics=3, sweeps=2)
    a = tm.fit(occ, cfg)
    b = tm.fit(occ.repartition(7), cfg)
    assert sorted(a.collect()) == sorted(b.collect())
    tot = tm.totals(a, 3)
    assert tot.background + tot.topical == occ.count()
    assert sum(tot.topic_tokens) == tot.topical
    counts = tm.assignment_counts(a)
    users = counts.where("kind = 'user_topic'").agg(F.sum("n")).first()[0]
    assert users == posts.count()


def test_recovers_planted_topics(spark):
    posts = planted_corpus(spark)
    occ = cp.tag_occurrences(cp.tagged_posts(posts))
    state = tm.fit(occ, tm.TopicModelConfig(topics=3, sweeps=20))
    z = state.where("position = 0").select("post_id", "z").join(posts, "post_id")
    majority = z.groupBy("z", "planted").count().groupBy("z").agg(F.max("count").alias("m"))
    purity = majority.agg(F.sum("m")).first()[0] / posts.count()
    assert purity >= 0.8, purity


def test_trained_lexicon_uses_trained_topics(spark):
    from tagwise.plans import model_jobs
    from conftest import data_dir

    cfg = tm.TopicModelConfig(topics=4, sweeps=2, top_tags=5)
    top, lexicon = model_jobs.train_topics(spark, data_dir("sf0.001"), cfg)
    tags = {(r["topic_id"], r["tag"]) for r in top.collect()}
    own = lexicon.join(top.select("topic_id", F.col("tag").alias("word")), ["topic_id", "word"])
    assert own.count() > 0
    assert {(r["topic_id"], r["word"]) for r in own.collect()} <= tags


COMPAT = tm.TopicModelConfig(topics=2, alpha=0.5, beta=0.5, beta_b=0.5, gamma=0.5, compat=True)


def test_compat_formulas(state):
    post = {(r["post_id"], r["topic_id"]): r["p"] for r in tm.post_topic_posterior(state, COMPAT).collect()}
    assert close(post[(1, 0)], "45/47")
    bg = tm.token_background_probability(state, COMPAT).where("post_id = 2 AND position = 1").first()
    assert close(bg["p_background"], "1/12")
    phi = {(r["topic_id"], r["tag"]): r["phi"] for r in tm.topic_tag_probs(state, COMPAT).collect()}
    assert close(phi[(0, "a")], "7/10") and close(phi[(1, "b")], "3/10") and close(phi[(1, "a")], "1/10")
    phib = {r["tag"]: r["phi_b"] for r in tm.background_tag_probs(state, COMPAT).collect()}
    assert close(phib["b"], "3/8") and close(phib["c"], "1/8")
    theta = {(r["user_id"], r["topic_id"]): r["theta"] for r in tm.user_topic_mix(state, COMPAT).collect()}
    assert close(theta[("u1", 0)], "5/6")


def test_decoding_encoded_tags_gives_them_back(spark):
    from conftest import data_dir
    from tagwise.sources.posts import read_clean_posts

    posts = read_clean_posts(spark, data_dir("odd"), ["post_id", "user_id", "text"])
    occ = cp.tag_occurrences(cp.tagged_posts(posts))
    vocab = cp.build_vocabulary(occ)
    ids = [r["word_id"] for r in vocab.collect()]
    assert sorted(ids) == list(range(len(ids)))
    back = cp.decode_tags(cp.encode_tags(occ, vocab), vocab)
    assert sorted(back.collect()) == sorted(occ.select("post_id", "user_id", "position", "tag").collect())


def _u(key):
    import hashlib

    return (int(hashlib.md5(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32


def test_half_sweeps_match_brute_force(state):
    cfg = tm.TopicModelConfig(topics=2, alpha=0.5, beta=0.5, beta_b=0.5, gamma=0.5, seed=3)
    post = {(r["post_id"], r["topic_id"]): r["p"] for r in tm.post_topic_posterior(state, cfg).collect()}
    drawn = {r["post_id"]: r["z"] for r in tm.resample_post_topics(state, cfg, sweep=1).where("position = 0").collect()}
    for d in (1, 2, 3):
        u, acc, z = _u(f"3:z:1:{d}:0"), 0.0, 1
        for k in (0, 1):
            acc += post[(d, k)]
            if acc >= u:
                z = k
                break
        assert drawn[d] == z, (d, u, post)
    probs = {(r["post_id"], r["position"]): r["p_background"] for r in tm.token_background_probability(state, cfg).collect()}
    switched = {(r["post_id"], r["position"]): r["topical"] for r in tm.resample_token_switches(state, cfg, sweep=1).collect()}
    for (d, i), p in probs.items():
        assert switched[(d, i)] == (_u(f"3:x:1:{d}:{i}") > p)
