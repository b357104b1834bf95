-- uses: prepare_interactions
SELECT user_id, user_type, page,
       row_number() OVER (PARTITION BY user_id, user_type ORDER BY min(pos), page) AS seq
FROM prepare_interactions
GROUP BY user_id, user_type, page
