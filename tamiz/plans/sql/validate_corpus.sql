-- One row per check of the labelled corpus, in order.
WITH s AS (
  SELECT count(*)::BIGINT AS n, count(tweet_text)::BIGINT AS n_text,
         count(DISTINCT class) FILTER (WHERE class NOT IN ('anorexia', 'control'))::BIGINT AS n_unknown
  FROM posts
)
SELECT 'required_columns' AS "check", true AS passed, 0::BIGINT AS detail
UNION ALL SELECT 'has_rows', n > 0, n FROM s
UNION ALL SELECT 'has_text', n_text > 0, n_text FROM s
UNION ALL SELECT 'known_classes', n_unknown = 0, n_unknown FROM s
