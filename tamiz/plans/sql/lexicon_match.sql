-- Per upload row (copies kept) and lexicon category: distinct active terms found in the cleaned text.
WITH t AS (
  SELECT lower(regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS category,
         lower(regexp_replace(term, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS term
  FROM lexicon_terms
), lex AS (
  SELECT DISTINCT category, term FROM t WHERE term <> ''
), repaired AS (
  SELECT row_id, batch_id, contenido,
         CASE WHEN contenido IS NULL THEN '' WHEN contenido = '' OR regexp_matches(contenido, '[^\x{0}-\x{FF}]') THEN contenido
              ELSE coalesce(try(decode(from_hex(array_to_string(
                     list_transform(string_split(contenido, ''), lambda c: printf('%02X', unicode(c))), '')))),
                   contenido)
         END AS r
  FROM uploads
), cleaned AS (
  SELECT row_id,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r),
           'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
           '@[\pL\pN_]+', ' ', 'g'),
           '[^\pL\pN_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}#]', ' ', 'g'),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS clean
  FROM repaired
), counts AS (
  SELECT c.row_id, l.category, count(DISTINCT l.term) AS n
  FROM cleaned c JOIN lex l ON contains(c.clean, l.term)
  GROUP BY c.row_id, l.category
), categories AS (
  SELECT * FROM (VALUES ('risk'), ('positive_safe'), ('negation_safe'), ('generic_safe')) AS k(category)
)
SELECT c.row_id, k.category, coalesce(n.n, 0)::INTEGER AS n_terms, coalesce(n.n, 0) > 0 AS any_term
FROM cleaned c JOIN categories k ON true
LEFT JOIN counts n ON n.row_id = c.row_id AND n.category = k.category
