-- The term counts of every distinct body, exported or updated, by its hash.
SELECT body_hash, term, count(*) AS term_count
FROM (
    SELECT md5(body) AS body_hash, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT body FROM articles UNION SELECT body FROM article_updates)
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
