-- Latest score of each (post, model) by scored_at, ties to the larger score_id.
SELECT post_id, model_key, probability, predicted_label, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, model_key ORDER BY scored_at DESC, score_id DESC) AS k
  FROM model_scores) WHERE k = 1
