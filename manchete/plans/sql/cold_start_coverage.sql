-- uses: held_out_reads, interaction_matrix, candidate_pool, user_types
WITH readers AS (
    SELECT DISTINCT user_id, user_type, 1 AS known_reader FROM prepare_interactions
), pages AS (
    SELECT 'Logged' AS user_type, page, 1 AS known_page FROM interaction_matrix
    UNION
    SELECT 'Non-Logged', page, 1 FROM candidate_pool
)
SELECT user_type, count(page) AS pair_count, count(known_reader) AS known_reader_pairs,
       count(known_page) AS known_page_pairs, count(known_reader + known_page) AS known_both_pairs
FROM user_types
LEFT JOIN held_out_reads USING (user_type)
LEFT JOIN readers USING (user_id, user_type)
LEFT JOIN pages USING (user_type, page)
GROUP BY user_type
