-- Per model and cut-off t in 0.05 .. 0.95: confusion counts and accuracy when probability >= t predicts 1.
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
), grid AS (
  SELECT round(i / 100.0, 2)::DOUBLE AS threshold FROM range(5, 96) AS r(i)
), cells AS (
  SELECT s.model_key, g.threshold,
         count(*) FILTER (WHERE label = 1 AND probability >= g.threshold)::BIGINT AS tp,
         count(*) FILTER (WHERE label = 0 AND probability >= g.threshold)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < g.threshold)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 0 AND probability < g.threshold)::BIGINT AS tn
  FROM scored s, grid g GROUP BY s.model_key, g.threshold
), acc AS (
  SELECT *, (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy FROM cells
)
SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY accuracy DESC, threshold) = 1 AS is_best FROM acc
