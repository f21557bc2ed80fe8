-- Columns of the uploads table with their Spark type names, the row count and the guessed text column:
-- names and hints reduced to lower-case letters and digits, hints tried in order for an exact match,
-- then in order again for the first column containing the hint.
WITH cols AS (
  SELECT ordinal_position::INTEGER AS position, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS data_type,
         regexp_replace(lower(column_name), '[^a-z0-9]', '', 'g') AS reduced
  FROM information_schema.columns WHERE table_name = 'uploads'
), hints AS (
  SELECT * FROM (VALUES (1, 'tweettext'), (2, 'text'), (3, 'texto'), (4, 'contenido'), (5, 'post'),
                        (6, 'mensaje'), (7, 'comentario'), (8, 'body'), (9, 'caption')) AS h(k, hint)
), candidates AS (
  SELECT c.position, 0 AS pass, h.k FROM cols c JOIN hints h ON c.reduced = h.hint
  UNION ALL
  SELECT c.position, 1 AS pass, h.k FROM cols c JOIN hints h ON contains(c.reduced, h.hint)
), guess AS (
  SELECT position FROM candidates ORDER BY pass, k, position LIMIT 1
)
SELECT c.position, c.column_name, c.data_type, (SELECT count(*) FROM uploads)::BIGINT AS n_rows,
       coalesce(c.position = (SELECT position FROM guess), false) AS is_text_guess
FROM cols c
