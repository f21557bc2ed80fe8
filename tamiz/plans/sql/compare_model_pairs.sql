-- Every two models on the posts both scored, with the exact two-sided sign test of their disagreements.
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
), pairs AS (
  SELECT a.model_key AS model_a, b.model_key AS model_b, count(*) AS n,
         count(*) FILTER (WHERE a.prediction = a.label AND b.prediction = b.label) AS n_both_right,
         count(*) FILTER (WHERE a.prediction = a.label AND b.prediction <> b.label) AS n_only_a,
         count(*) FILTER (WHERE a.prediction <> a.label AND b.prediction = b.label) AS n_only_b,
         count(*) FILTER (WHERE a.prediction <> a.label AND b.prediction <> b.label) AS n_both_wrong
  FROM scored a JOIN scored b ON a.post_id = b.post_id AND a.model_key < b.model_key
  GROUP BY ALL
), tails AS (
  SELECT model_a, model_b, sum(exp(lgamma(d + 1) - lgamma(i + 1) - lgamma(d - i + 1) - d * ln(2))) AS tail
  FROM (SELECT model_a, model_b, (n_only_a + n_only_b)::DOUBLE AS d,
               unnest(range(least(n_only_a, n_only_b) + 1))::DOUBLE AS i FROM pairs)
  GROUP BY ALL
)
SELECT model_a, model_b, n, n_both_right, n_only_a, n_only_b, n_both_wrong,
       (n_only_a - n_only_b) / n AS accuracy_gain, round(round(least(1.0, 2 * tail), 12), 6) AS p_value
FROM pairs JOIN tails USING (model_a, model_b)
