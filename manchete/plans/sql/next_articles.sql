-- uses: unpack_histories
WITH moves AS (
    SELECT lag(page) OVER (PARTITION BY user_id ORDER BY read_at, page) AS seed, page
    FROM (SELECT DISTINCT user_id, read_at, page FROM unpack_histories)
    WHERE read_at IS NOT NULL AND page <> ''
)
SELECT seed, row_number() OVER (PARTITION BY seed ORDER BY count(*) DESC, page) AS rank, page,
       count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY seed) AS share
FROM moves
WHERE seed <> page
GROUP BY seed, page
QUALIFY rank <= 5
