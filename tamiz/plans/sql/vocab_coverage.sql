-- Share of each upload row's whitespace tokens (repeats counted) that are unigrams of the vocabulary
-- fitted on all prepared posts (runs of two or more word characters, 2 <= df <= 0.95 N).
WITH r AS (
  SELECT row_id,
         CASE WHEN contenido IS NULL THEN ''
              WHEN contenido = '' OR regexp_matches(contenido, '[^\x{0}-\x{FF}]') THEN contenido
              ELSE coalesce(try(decode(from_hex(array_to_string(
                     list_transform(string_split(contenido, ''), lambda c: printf('%02X', unicode(c))), '')))),
                   contenido)
         END AS t
  FROM uploads
), s AS (
  SELECT row_id,
         regexp_replace(regexp_replace(regexp_replace(lower(t),
           'http[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
           '@[\pL\pN_]+', ' ', 'g'),
           '[^\pL\pN_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}#]', ' ', 'g') AS t
  FROM r
), up_clean AS (
  SELECT row_id, trim(regexp_replace(t, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS clean FROM s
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
), n_posts AS (
  SELECT count(*) AS n FROM post_clean
), unigrams AS (
  SELECT term FROM (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(clean, '[\pL\pN_]{2,}')) AS term FROM post_clean)
  GROUP BY term HAVING count(*) >= 2 AND count(*) <= 0.95 * (SELECT n FROM n_posts)
), tokens AS (
  SELECT row_number() OVER () AS rid, row_id, CASE WHEN clean = '' THEN [] ELSE string_split(clean, ' ') END AS toks
  FROM up_clean
), known AS (
  SELECT x.rid, count(*) AS n
  FROM (SELECT rid, unnest(toks) AS tok FROM tokens) x JOIN unigrams u ON x.tok = u.term
  GROUP BY x.rid
)
SELECT t.row_id, len(t.toks)::INTEGER AS n_tokens, coalesce(k.n, 0)::INTEGER AS n_known,
       CASE WHEN len(t.toks) = 0 THEN 0.0::DOUBLE ELSE coalesce(k.n, 0)::DOUBLE / len(t.toks) END AS coverage
FROM tokens t LEFT JOIN known k USING (rid)
