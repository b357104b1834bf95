-- uses: vector_scores
SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, vec_id) AS rank, vec_id, score
FROM vector_scores
QUALIFY rank <= 5
