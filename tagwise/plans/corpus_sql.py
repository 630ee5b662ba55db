"""Result SQL (DuckDB): what the corpus jobs return."""

from tagwise.plans.sql_common import POSTS, tags_expr, with_ctes

TAGGED = f"""
tp AS (SELECT post_id, user_id, {tags_expr('text')} AS tags FROM cp
       WHERE len({tags_expr('text')}) > 0),
occ AS (SELECT post_id, user_id, unnest(tags) AS tag,
               CAST(unnest(range(len(tags))) AS INTEGER) AS position FROM tp),
firsts AS (SELECT tag, min((user_id, post_id, position)) AS f FROM occ GROUP BY tag),
vocab AS (SELECT tag, CAST(row_number() OVER (ORDER BY f) - 1 AS BIGINT) AS word_id FROM firsts)"""

USER_TAG_POSTS = with_ctes(POSTS, TAGGED) + """
SELECT user_id, list({'post_id': post_id, 'tags': tags} ORDER BY post_id) AS posts
FROM tp GROUP BY user_id"""

CORPUS_SIZE = with_ctes(POSTS, TAGGED) + """
SELECT (SELECT count(DISTINCT user_id) FROM tp) AS users,
       (SELECT count(*) FROM tp) AS tagged_posts,
       (SELECT count(*) FROM occ) AS tag_tokens,
       (SELECT count(DISTINCT tag) FROM occ) AS distinct_tags,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM tp GROUP BY user_id)) AS max_user_posts"""

TAG_VOCABULARY = with_ctes(POSTS, TAGGED) + " SELECT tag, word_id FROM vocab"

ENCODED_TAGS = (
    with_ctes(POSTS, TAGGED)
    + " SELECT o.post_id, o.user_id, o.position, v.word_id FROM occ o JOIN vocab v ON v.tag = o.tag"
)
