-- Upload text normalised for models: repair, lowercase, drop URLs and mentions, keep word characters,
-- whitespace and '#', collapse whitespace. Word characters are Unicode letters, digits and '_'.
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
)
SELECT row_id, trim(regexp_replace(t, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS clean_text FROM s
