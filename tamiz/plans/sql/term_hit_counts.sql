-- Per active lexicon term: distinct valid upload rows and prepared positive / negative posts whose
-- cleaned text contains it; terms without any hit included.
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
), prepared AS (
  SELECT post_id, CASE class WHEN 'anorexia' THEN 1 ELSE 0 END AS label,
         CASE WHEN tweet_text = '' OR regexp_matches(tweet_text, '[^\x{0}-\x{FF}]') THEN tweet_text
              ELSE coalesce(try(decode(from_hex(array_to_string(
                     list_transform(string_split(tweet_text, ''), lambda c: printf('%02X', unicode(c))), '')))),
                   tweet_text)
         END AS r
  FROM posts WHERE tweet_text IS NOT NULL AND class IN ('anorexia', 'control')
), post_clean AS (
  SELECT post_id, label,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(r),
           'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
           '@[\pL\pN_]+', ' ', 'g'),
           '[^\pL\pN_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}#]', ' ', 'g'),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS clean
  FROM prepared
), up_hits AS (
  SELECT l.category, l.term, count(DISTINCT c.row_id) AS n
  FROM cleaned c JOIN lex l ON contains(c.clean, l.term) GROUP BY l.category, l.term
), post_hits AS (
  SELECT l.category, l.term, count(*) FILTER (WHERE p.label = 1) AS n_pos, count(*) FILTER (WHERE p.label = 0) AS n_neg
  FROM post_clean p JOIN lex l ON contains(p.clean, l.term) GROUP BY l.category, l.term
)
SELECT l.category, l.term, coalesce(u.n, 0)::BIGINT AS n_uploads, coalesce(p.n_pos, 0)::BIGINT AS n_pos,
       coalesce(p.n_neg, 0)::BIGINT AS n_neg
FROM lex l LEFT JOIN up_hits u USING (category, term) LEFT JOIN post_hits p USING (category, term)
