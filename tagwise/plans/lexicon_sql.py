"""Result SQL (DuckDB): what the lexicon jobs return."""

from tagwise.plans.sql_common import CONTENT_ROWS, POSTS, WORD_MAP, tags_expr, token_rows, with_ctes

# Long topic tags of the wide board.
BOARD = """
board AS (
  SELECT CAST(substr(col, 6) AS INTEGER) AS topic_id, CAST(pos + 1 AS INTEGER) AS tag_rank, tag
  FROM (UNPIVOT topic_board ON COLUMNS('^topic[0-9]+$') INTO NAME col VALUE tag))"""

# count(t, w) over clean posts with both a tag and a content word.
TAG_WORD_CTES = with_ctes(
    POSTS, WORD_MAP, token_rows("cp", "post_id, user_id"), CONTENT_ROWS, BOARD
) + f""",
pt AS (SELECT post_id, unnest({tags_expr('text')}) AS tag FROM cp),
tc AS (SELECT post_id, tag, count(*) AS tc FROM pt GROUP BY post_id, tag),
wc AS (SELECT post_id, lemma AS word, count(*) AS wc FROM cw GROUP BY post_id, lemma),
tw AS (SELECT tc.tag, wc.word, CAST(sum(tc.tc * wc.wc) AS BIGINT) AS n
       FROM tc JOIN wc ON wc.post_id = tc.post_id GROUP BY tc.tag, wc.word),
sets AS (SELECT DISTINCT topic_id, tag FROM board)"""

TAG_WORD_COUNTS = TAG_WORD_CTES + " SELECT tag, word, n FROM tw"

TOPIC_TAG_CONTEXT = (
    TAG_WORD_CTES + " SELECT s.topic_id, tw.tag, tw.word, tw.n FROM tw JOIN sets s ON s.tag = tw.tag"
)

TOPIC_LEXICON = TAG_WORD_CTES + """
SELECT topic_id, word, CAST(sum(f) AS BIGINT) AS frequency FROM (
  SELECT s.topic_id, tw.word, tw.n AS f FROM tw JOIN sets s ON s.tag = tw.tag
  UNION ALL
  SELECT s.topic_id, s.tag AS word, 1 AS f FROM sets s WHERE s.tag IN (SELECT tag FROM tw)
) GROUP BY topic_id, word"""

MERGED_LEXICON = """
SELECT CAST(topic_num AS INTEGER) AS topic_id, word, CAST(sum(frequency) AS BIGINT) AS frequency,
       CAST(count(*) AS BIGINT) AS pieces
FROM published_lexicon GROUP BY topic_num, word"""

TOPIC_TAG_OVERLAP = with_ctes(BOARD) + """
SELECT tag, CAST(count(DISTINCT topic_id) AS INTEGER) AS topics,
       list(DISTINCT topic_id ORDER BY topic_id) AS topic_ids, CAST(min(tag_rank) AS INTEGER) AS best_rank
FROM board GROUP BY tag HAVING count(DISTINCT topic_id) >= 2"""

TOPIC_TAGS = with_ctes(BOARD) + " SELECT topic_id, tag_rank, tag FROM board"
