"""Result SQL (DuckDB): what the topic-model jobs return over the seeded starting
state (30 topics, seed 42, priors 0.01)."""

from tagwise.plans.corpus_sql import TAGGED
from tagwise.plans.sql_common import POSTS, with_ctes


def _u(key: str) -> str:
    """Seeded uniform of a key string: first 32 bits of its MD5."""
    return f"((('0x' || substr(md5({key}), 1, 8))::BIGINT::DOUBLE + 0.5) / 4294967296)"


START_CTES = with_ctes(POSTS, TAGGED) + f""",
st AS (SELECT post_id, user_id, position, tag,
              CAST(floor(30 * {_u("'42:z:0:' || post_id || ':0'")}) AS INTEGER) AS z,
              {_u("'42:x:0:' || post_id || ':' || position")} < 0.5 AS topical FROM occ),
topics AS (SELECT CAST(range AS INTEGER) AS k FROM range(30)),
V AS (SELECT count(DISTINCT tag) AS v FROM st),
du AS (SELECT user_id, count(*) AS d FROM st WHERE position = 0 GROUP BY user_id),
nuk AS (SELECT user_id, z AS k, count(*) AS n FROM st WHERE position = 0 GROUP BY user_id, z),
nkw AS (SELECT z AS k, tag, count(*) AS n FROM st WHERE topical GROUP BY z, tag),
nk AS (SELECT t.k, coalesce(sum(n.n), 0) AS n FROM topics t LEFT JOIN nkw n ON n.k = t.k GROUP BY t.k),
bw AS (SELECT tag, count(*) FILTER (WHERE NOT topical) AS n FROM st GROUP BY tag),
tot AS (SELECT count(*) FILTER (WHERE NOT topical) AS nb, count(*) FILTER (WHERE topical) AS nt,
               count(*) AS n FROM st)"""

START_STATE = START_CTES + " SELECT post_id, user_id, position, tag, z, topical FROM st"

START_COUNTS = START_CTES + """
SELECT 'user_topic' AS kind, user_id, k AS topic_id, NULL::VARCHAR AS tag, CAST(n AS BIGINT) AS n FROM nuk
UNION ALL SELECT 'topic_tag', NULL, k, tag, CAST(n AS BIGINT) FROM nkw
UNION ALL SELECT 'background_tag', NULL, NULL, tag, CAST(n AS BIGINT) FROM bw WHERE n > 0"""

START_USER_MIX = START_CTES + """
SELECT du.user_id, t.k AS topic_id, (coalesce(nuk.n, 0) + 0.01) / (du.d + 30 * 0.01) AS theta
FROM du CROSS JOIN topics t LEFT JOIN nuk ON nuk.user_id = du.user_id AND nuk.k = t.k"""

START_TOPIC_TAG_PROBS = START_CTES + """
SELECT t.k AS topic_id, b.tag, (coalesce(nkw.n, 0) + 0.01) / (nk.n + (SELECT v FROM V) * 0.01) AS phi
FROM topics t CROSS JOIN bw b JOIN nk ON nk.k = t.k
LEFT JOIN nkw ON nkw.k = t.k AND nkw.tag = b.tag"""

START_BACKGROUND_PROBS = START_CTES + """
SELECT tag, (n + 0.01) / ((SELECT nb FROM tot) + (SELECT v FROM V) * 0.01) AS phi_b FROM bw"""

START_BACKGROUND_SHARE = START_CTES + """
SELECT (nb + 0.01) / (n + 0.02) AS background, 1 - (nb + 0.01) / (n + 0.02) AS topical,
       CAST(nb AS BIGINT) AS background_tokens, CAST(n AS BIGINT) AS tokens FROM tot"""

START_TOP_TAGS = START_CTES + """
SELECT topic_id, tag_rank, tag, phi FROM (
  SELECT t.k AS topic_id, vo.tag,
         CAST(row_number() OVER (PARTITION BY t.k ORDER BY coalesce(nkw.n, 0) DESC, vo.word_id)
              AS INTEGER) AS tag_rank,
         (coalesce(nkw.n, 0) + 0.01) / (nk.n + (SELECT v FROM V) * 0.01) AS phi
  FROM topics t CROSS JOIN vocab vo JOIN nk ON nk.k = t.k
  LEFT JOIN nkw ON nkw.k = t.k AND nkw.tag = vo.tag
) WHERE tag_rank <= 15"""

START_POST_POSTERIOR = START_CTES + """,
posts_z AS (SELECT post_id, user_id, z FROM st WHERE position = 0),
tt AS (SELECT post_id, tag, position,
              row_number() OVER (PARTITION BY post_id, tag ORDER BY position) - 1 AS j,
              count(*) OVER (PARTITION BY post_id, tag) AS c
       FROM st WHERE topical),
td AS (SELECT p.post_id, count(tt.position) AS t FROM posts_z p LEFT JOIN tt ON tt.post_id = p.post_id
       GROUP BY p.post_id),
num AS (SELECT tt.post_id, t.k,
               sum(ln(coalesce(nkw.n, 0) - CASE WHEN t.k = p.z THEN tt.c ELSE 0 END + 0.01 + tt.j)) AS s
        FROM tt JOIN posts_z p ON p.post_id = tt.post_id CROSS JOIN topics t
        LEFT JOIN nkw ON nkw.k = t.k AND nkw.tag = tt.tag GROUP BY tt.post_id, t.k),
den AS (SELECT p.post_id, t.k,
               coalesce(sum(ln(nk.n - CASE WHEN t.k = p.z THEN td.t ELSE 0 END
                               + (SELECT v FROM V) * 0.01 + i.i)), 0) AS s
        FROM posts_z p JOIN td ON td.post_id = p.post_id CROSS JOIN topics t JOIN nk ON nk.k = t.k
        LEFT JOIN (SELECT range AS i FROM range(100000)) i ON i.i < td.t
        GROUP BY p.post_id, t.k),
lp AS (SELECT p.post_id, t.k,
              ln(coalesce(nuk.n, 0) - CASE WHEN t.k = p.z THEN 1 ELSE 0 END + 0.01)
              - ln(du.d - 1 + 0.3) + coalesce(num.s, 0) - den.s AS l
       FROM posts_z p CROSS JOIN topics t JOIN du ON du.user_id = p.user_id
       LEFT JOIN nuk ON nuk.user_id = p.user_id AND nuk.k = t.k
       LEFT JOIN num ON num.post_id = p.post_id AND num.k = t.k
       JOIN den ON den.post_id = p.post_id AND den.k = t.k),
ex AS (SELECT post_id, k, exp(l - max(l) OVER (PARTITION BY post_id)) AS e FROM lp)
SELECT post_id, k AS topic_id, e / sum(e) OVER (PARTITION BY post_id) AS p FROM ex"""

START_BACKGROUND_PROBABILITY = START_CTES + """,
x AS (
  SELECT s.post_id, s.position, s.tag,
         coalesce(b.n, 0) - CASE WHEN s.topical THEN 0 ELSE 1 END AS bw1,
         (SELECT nb FROM tot) - CASE WHEN s.topical THEN 0 ELSE 1 END AS nb1,
         (SELECT nt FROM tot) - CASE WHEN s.topical THEN 1 ELSE 0 END AS nt1,
         coalesce(nkw.n, 0) - CASE WHEN s.topical THEN 1 ELSE 0 END AS nzw1,
         nk.n - CASE WHEN s.topical THEN 1 ELSE 0 END AS nz1
  FROM st s LEFT JOIN bw b ON b.tag = s.tag LEFT JOIN nkw ON nkw.k = s.z AND nkw.tag = s.tag
  JOIN nk ON nk.k = s.z),
y AS (SELECT post_id, position, tag,
             (nb1 + 0.01) * (bw1 + 0.01) / (nb1 + (SELECT v FROM V) * 0.01) AS p0,
             (nt1 + 0.01) * (nzw1 + 0.01) / (nz1 + (SELECT v FROM V) * 0.01) AS p1 FROM x)
SELECT post_id, position, tag, p0 / (p0 + p1) AS p_background FROM y"""
