-- Per model, count and half-even rounded percentage of each stored predicted label, NULL included.
WITH c AS (SELECT model_key, predicted_label, count(*)::BIGINT AS n FROM model_scores GROUP BY ALL)
SELECT model_key, predicted_label, n,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY model_key), 2)::DOUBLE AS pct
FROM c
