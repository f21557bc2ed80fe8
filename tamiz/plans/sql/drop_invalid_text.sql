-- Upload rows whose text is not NULL, blank, nan, none or null after stripping Unicode whitespace.
SELECT * FROM uploads
WHERE contenido IS NOT NULL
  AND lower(regexp_replace(contenido, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'))
      NOT IN ('', 'nan', 'none', 'null')
