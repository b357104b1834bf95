-- uses: held_out_reads, prepare_interactions, user_types
WITH lists AS (
    SELECT user_type, page,
           row_number() OVER (PARTITION BY user_type ORDER BY count(DISTINCT user_id) DESC, page) AS rank
    FROM prepare_interactions
    GROUP BY user_type, page
    QUALIFY rank <= 5
), readers AS (
    SELECT user_type, user_id, count(*) AS pages, count(rank) AS hits, min(rank) AS first_hit
    FROM held_out_reads
    SEMI JOIN prepare_interactions USING (user_id, user_type)
    LEFT JOIN lists USING (user_type, page)
    GROUP BY ALL
)
SELECT user_type, count(user_id) AS reader_count, avg((hits > 0)::INT) AS hit_rate,
       avg(hits / pages) AS recall, avg(CASE WHEN hits = 0 THEN 0 ELSE 1 / first_hit END) AS mrr
FROM user_types LEFT JOIN readers USING (user_type)
GROUP BY user_type
