-- The ten uploads with the smallest row_id, all columns unchanged.
SELECT row_id, batch_id, author, contenido, lang_hint, posted_at
FROM uploads
ORDER BY row_id
LIMIT 10
