-- uses: top_keywords
WITH RECURSIVE page_keywords AS (
    SELECT DISTINCT page, unnest(keywords) AS keyword FROM top_keywords
), links AS (
    SELECT a.page, b.page AS other
    FROM page_keywords a JOIN page_keywords b USING (keyword)
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT page, page AS origin FROM articles
    UNION
    SELECT other, origin FROM reached JOIN links USING (page) WHERE origin < other
)
SELECT page, min(origin) AS story, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM reached
GROUP BY page
