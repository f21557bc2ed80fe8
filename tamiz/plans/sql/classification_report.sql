-- Per model: per-class precision, recall, F1 and support, accuracy, macro and weighted averages.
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
), c AS (
  SELECT model_key, n, tp + fn AS s1, tn + fp AS s0,
         coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
         coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS acc
  FROM counts
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0
  FROM c
)
SELECT model_key, '0' AS row_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_key, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model_key, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT model_key, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model_key, 'weighted avg',
       coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f1_0 * s0 + f1_1 * s1) / nullif(s0 + s1, 0), 0), n FROM f
