-- uses: vector_scores
SELECT seed_id AS left_id, vec_id AS right_id, score
FROM vector_scores
WHERE seed_id < vec_id AND round(score, 9) >= 0.3
