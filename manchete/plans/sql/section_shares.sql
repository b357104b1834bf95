-- uses: prepare_interactions
SELECT user_type, section, count(*) AS read_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_type) AS share,
       row_number() OVER (PARTITION BY user_type ORDER BY count(*) DESC, section) AS rank
FROM prepare_interactions
GROUP BY user_type, section
