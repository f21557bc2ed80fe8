-- One row per model: accuracy, precision, recall, F1 and AUC rounded half-up to 4 decimals.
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
), pairs AS (
  SELECT model_key, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY model_key, probability
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_key ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM pairs
), auc AS (
  SELECT model_key, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
  FROM cum GROUP BY model_key
), m AS (
  SELECT model_key,
         coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
         coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall
  FROM counts
)
SELECT m.model_key, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision, round(recall, 4) AS recall,
       round(coalesce(2 * precision * recall / nullif(precision + recall, 0), 0), 4) AS f1,
       round(auc.auc, 4) AS roc_auc
FROM m LEFT JOIN auc USING (model_key)
ORDER BY roc_auc DESC NULLS LAST, model_key
