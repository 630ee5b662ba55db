"""Result SQL (DuckDB): what the profile jobs return."""

from tagwise.plans.lexicon_sql import BOARD
from tagwise.plans.sql_common import CONTENT_ROWS, POSTS, WORD_MAP, tags_expr, token_rows, with_ctes



def profile_ctes(source: str, *before: str) -> str:
    """Term counts, scores, ranks and keywords of the users of ``source``
    (a CTE with post_id, user_id, text defined by ``before``)."""
    return with_ctes(
        *before, WORD_MAP, token_rows(source, "post_id, user_id"), CONTENT_ROWS, BOARD
    ) + f""",
terms AS (
  SELECT user_id, unnest({tags_expr('text')}) AS term FROM {source}
  UNION ALL
  SELECT user_id, lemma AS term FROM cw),
utc AS (SELECT user_id, term, CAST(count(*) AS BIGINT) AS n FROM terms GROUP BY user_id, term),
lex AS (SELECT CAST(topic_num AS INTEGER) AS topic_id, word, sum(frequency) AS frequency
        FROM published_lexicon GROUP BY topic_num, word),
m AS (SELECT u.user_id, u.term, l.topic_id, u.n, CAST(l.frequency AS BIGINT) AS frequency,
             CAST(u.n * l.frequency AS BIGINT) AS weight
      FROM utc u JOIN lex l ON l.word = u.term),
sc AS (SELECT user_id, topic_id, CAST(sum(weight) AS BIGINT) AS score FROM m GROUP BY user_id, topic_id),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, topic_id) AS INTEGER)
              AS topic_rank FROM sc),
kw AS (SELECT r.user_id, r.topic_id, b.tag_rank, b.tag FROM rk r
       JOIN board b ON b.topic_id = r.topic_id AND b.tag_rank <= 5 WHERE r.topic_rank = 1)"""


PROFILE_CTES = profile_ctes("cp", POSTS)

USER_TERM_COUNTS = PROFILE_CTES + " SELECT user_id, term, n FROM utc"
USER_TERM_MATCHES = PROFILE_CTES + " SELECT * FROM m"
USER_TOPIC_SCORES = PROFILE_CTES + " SELECT * FROM sc"
RANKED_USER_TOPICS = PROFILE_CTES + " SELECT user_id, topic_id, score, topic_rank FROM rk"
BEST_USER_TOPIC = PROFILE_CTES + " SELECT user_id, topic_id, score FROM rk WHERE topic_rank = 1"
USER_KEYWORDS = PROFILE_CTES + " SELECT user_id, topic_id, tag_rank, tag FROM kw"
