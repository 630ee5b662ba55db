"""Result SQL (DuckDB) of the jobs that follow published topics over time."""

from tagwise.plans.profile_sql import profile_ctes
from tagwise.plans.sql_common import POSTS, tags_expr

DAILY_TRENDS = profile_ctes(
    "pp", POSTS, "pp AS (SELECT post_id, post_id AS user_id, text FROM cp WHERE ts IS NOT NULL)"
) + """
SELECT CAST(cp.ts AT TIME ZONE 'UTC' AS DATE) AS day, rk.topic_id, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(DISTINCT cp.user_id) AS BIGINT) AS users
FROM rk JOIN cp ON cp.post_id = rk.user_id WHERE rk.topic_rank = 1 GROUP BY ALL"""

KEYWORD_BACKTEST = profile_ctes(
    "ep", POSTS, "ep AS (SELECT post_id, user_id, text FROM cp WHERE ts < TIMESTAMPTZ '2024-03-01 00:00:00+00')"
) + f""",
lp AS (SELECT post_id, user_id, {tags_expr('text')} AS tags FROM cp
       WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND len({tags_expr('text')}) > 0),
uk AS (SELECT user_id, topic_id, list(tag) AS tags FROM kw GROUP BY ALL),
up AS (SELECT user_id, count(*) AS later_posts, flatten(list(tags)) AS tags FROM lp GROUP BY user_id),
hp AS (SELECT lp.user_id, count(*) AS n FROM lp JOIN uk ON uk.user_id = lp.user_id
       WHERE len(list_intersect(lp.tags, uk.tags)) > 0 GROUP BY ALL)
SELECT uk.user_id, uk.topic_id, CAST(up.later_posts AS BIGINT) AS later_posts,
       CAST(coalesce(hp.n, 0) AS BIGINT) AS hit_posts,
       CAST(len(list_filter(uk.tags, lambda t: list_contains(up.tags, t))) AS INTEGER) AS keywords_hit
FROM uk JOIN up ON up.user_id = uk.user_id LEFT JOIN hp ON hp.user_id = uk.user_id"""
