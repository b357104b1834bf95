-- uses: interaction_matrix
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, page) AS rank, page,
       weight, section_group
FROM interaction_matrix
JOIN (SELECT page, min(section_group) AS section_group FROM logged_interactions GROUP BY page) USING (page)
QUALIFY rank <= 5
