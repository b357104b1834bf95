-- uses: candidate_pool, content_text
WITH documents AS (
    SELECT page, copies, min(content) AS content
    FROM (SELECT page, count(*) AS copies FROM candidate_pool GROUP BY page) JOIN content_text USING (page)
    GROUP BY ALL
), counts AS (
    SELECT page, term, copies, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), weighed AS (
    SELECT *, term_count * (ln((1 + (SELECT sum(copies) FROM documents)) / (1 + df)) + 1) AS weight
    FROM (SELECT *, sum(copies) OVER (PARTITION BY term) AS df FROM counts)
)
SELECT page, term, copies, term_count, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY page)) AS tfidf
FROM weighed
