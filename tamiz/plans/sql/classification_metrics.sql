-- Per model, accuracy and class-1 precision, recall and F1; 0/0 is 0.
WITH latest AS (
  SELECT post_id, model_key, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, model_key ORDER BY scored_at DESC, score_id DESC) AS k
    FROM model_scores) WHERE k = 1
), labelled AS (
  SELECT post_id, CASE class WHEN 'anorexia' THEN 1 ELSE 0 END AS label
  FROM posts WHERE tweet_text IS NOT NULL AND class IN ('anorexia', 'control')
), scored AS (
  SELECT l.model_key, l.post_id, l.probability, b.label,
         CASE WHEN l.probability > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN labelled b USING (post_id)
  WHERE l.probability IS NOT NULL
), counts AS (
  SELECT model_key,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
         count(*)::BIGINT AS n
  FROM scored GROUP BY model_key
), m AS (
  SELECT model_key, n,
         coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
         coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall
  FROM counts
)
SELECT model_key, n, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM m
