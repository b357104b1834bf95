-- uses: candidate_pool
SELECT request_id, outcome,
       CASE WHEN outcome = 'in_pool' THEN page ELSE (SELECT min(page) FROM candidate_pool) END AS seed
FROM (
    SELECT *, CASE WHEN page IS NULL OR page = '' THEN 'missing'
                   WHEN page IN (SELECT page FROM candidate_pool) THEN 'in_pool'
                   WHEN page IN (SELECT page FROM articles) THEN 'outside_pool'
                   ELSE 'unknown' END AS outcome
    FROM feed_requests
    WHERE endpoint = 'news'
)
