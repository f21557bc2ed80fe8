-- Active lexicon: stripped, lowercased, blanks dropped, first occurrence kept (base before custom).
WITH t AS (
  SELECT lower(regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS category,
         lower(regexp_replace(term, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS term,
         origin, CASE origin WHEN 'base' THEN 0 ELSE 1 END AS o, position, term_id
  FROM lexicon_terms
), f AS (
  SELECT *, row_number() OVER (PARTITION BY category, term ORDER BY o, position, term_id) AS k FROM t WHERE term <> ''
)
SELECT category, term, origin, row_number() OVER (PARTITION BY category ORDER BY o, position, term_id)::INTEGER AS rank
FROM f WHERE k = 1
