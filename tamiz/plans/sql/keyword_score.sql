-- Rule baseline on every upload row: any active risk term in the lowercased raw text (NULL as '')
-- gives anorexia at 0.92, otherwise control at 0.08.
WITH t AS (
  SELECT lower(regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS category,
         lower(regexp_replace(term, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS term
  FROM lexicon_terms
), lex AS (
  SELECT DISTINCT category, term FROM t WHERE term <> ''
)
SELECT u.row_id,
       CASE WHEN hit THEN 'anorexia' ELSE 'control' END AS label,
       CASE WHEN hit THEN 0.92::DOUBLE ELSE 0.08::DOUBLE END AS risk_score
FROM (SELECT row_id, EXISTS (SELECT 1 FROM lex WHERE category = 'risk'
                             AND contains(lower(coalesce(contenido, '')), term)) AS hit FROM uploads) u
