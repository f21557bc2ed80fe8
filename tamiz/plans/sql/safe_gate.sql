-- Safe gate of every upload row on its cleaned text: a safe phrase and no risk term gives control at 0.05.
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
), flags AS (
  SELECT c.row_id,
         EXISTS (SELECT 1 FROM lex WHERE category = 'risk' AND contains(c.clean, term)) AS has_risk,
         EXISTS (SELECT 1 FROM lex WHERE category IN ('positive_safe', 'negation_safe', 'generic_safe')
                 AND contains(c.clean, term)) AS has_safe
  FROM cleaned c
)
SELECT row_id, has_risk, has_safe, has_safe AND NOT has_risk AS gated,
       CASE WHEN has_safe AND NOT has_risk THEN 'control' END AS predicted_label,
       CASE WHEN has_safe AND NOT has_risk THEN 0.05::DOUBLE END AS probability,
       CASE WHEN has_safe AND NOT has_risk THEN 'media' END AS confidence
FROM flags
