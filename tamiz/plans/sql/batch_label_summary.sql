-- Per upload file and label of the rule-baseline bulk scoring: rows, their share of the file's kept rows
-- (half-even, 2 decimals) and the file's distinct rows dropped for invalid text.
WITH t AS (
  SELECT lower(regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS category,
         lower(regexp_replace(term, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS term
  FROM lexicon_terms
), lex AS (
  SELECT DISTINCT category, term FROM t WHERE term <> ''
), valid AS (
  SELECT * FROM uploads
  WHERE contenido IS NOT NULL
    AND lower(regexp_replace(contenido, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'))
        NOT IN ('', 'nan', 'none', 'null')
), repaired AS (
  SELECT row_id, batch_id, contenido,
         CASE WHEN contenido = '' OR regexp_matches(contenido, '[^\x{0}-\x{FF}]') THEN contenido
              ELSE coalesce(try(decode(from_hex(array_to_string(
                     list_transform(string_split(contenido, ''), lambda c: printf('%02X', unicode(c))), '')))),
                   contenido)
         END AS r
  FROM valid
), cleaned AS (
  SELECT row_id, batch_id, lower(contenido) AS low,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r),
           'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
           '@[\pL\pN_]+', ' ', 'g'),
           '[^\pL\pN_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}#]', ' ', 'g'),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS clean
  FROM repaired
), flags AS (
  SELECT c.row_id, c.batch_id,
         EXISTS (SELECT 1 FROM lex WHERE category = 'risk' AND contains(c.low, term)) AS has_keyword,
         EXISTS (SELECT 1 FROM lex WHERE category = 'risk' AND contains(c.clean, term)) AS has_risk,
         EXISTS (SELECT 1 FROM lex WHERE category IN ('positive_safe', 'negation_safe', 'generic_safe')
                 AND contains(c.clean, term)) AS has_safe
  FROM cleaned c
), scored AS (
  SELECT f.row_id, f.batch_id,
         lower(regexp_replace(b.model_key, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS model_key,
         f.has_safe AND NOT f.has_risk AS gated,
         CASE WHEN f.has_keyword THEN 0.92::DOUBLE ELSE 0.08::DOUBLE END AS risk_score,
         coalesce(b.high_threshold, 0.70::DOUBLE) AS high, coalesce(b.low_threshold, 0.35::DOUBLE) AS low
  FROM flags f JOIN upload_batches b USING (batch_id)
), verdicts AS (
  SELECT DISTINCT row_id, batch_id, model_key,
         CASE WHEN gated THEN 'safe_gate' ELSE 'keywords' END AS decision_source,
         CASE WHEN gated THEN 0.05::DOUBLE ELSE risk_score END AS probability,
         CASE WHEN gated THEN 'control' WHEN risk_score >= high THEN 'anorexia'
              WHEN risk_score <= low THEN 'control' ELSE 'incierto' END AS label
  FROM scored
), counts AS (
  SELECT batch_id, label, count(*)::BIGINT AS n FROM verdicts GROUP BY batch_id, label
), dropped AS (
  SELECT batch_id, count(DISTINCT row_id)::BIGINT AS n_dropped FROM uploads
  WHERE batch_id IN (SELECT batch_id FROM upload_batches) AND NOT (row_id IN (SELECT row_id FROM valid))
  GROUP BY batch_id
)
SELECT c.batch_id, c.label, c.n, round_even(100.0 * c.n / sum(c.n) OVER (PARTITION BY c.batch_id), 2) AS pct,
       coalesce(d.n_dropped, 0)::BIGINT AS n_dropped
FROM counts c LEFT JOIN dropped d USING (batch_id)
