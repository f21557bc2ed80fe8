-- Posts' text with UTF-8 misread as Latin-1 undone, for the whole text or not at all; NULL becomes ''.
WITH t AS (
  SELECT post_id, tweet_text AS raw,
         CASE WHEN tweet_text IS NULL THEN ''
              WHEN tweet_text = '' OR regexp_matches(tweet_text, '[^\x{0}-\x{FF}]') THEN tweet_text
              ELSE coalesce(try(decode(from_hex(array_to_string(
                     list_transform(string_split(tweet_text, ''), lambda c: printf('%02X', unicode(c))), '')))),
                   tweet_text)
         END AS repaired
  FROM posts
)
SELECT post_id, repaired, raw IS NULL OR repaired <> raw AS changed FROM t
