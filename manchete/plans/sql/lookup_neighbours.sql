-- uses: vector_scores
SELECT e.vec_id AS seed_id, count(score) AS partner_count,
       (list(s.vec_id ORDER BY round(score, 9) DESC, s.vec_id) FILTER (score IS NOT NULL))[:5] AS neighbours
FROM embeddings e LEFT JOIN (SELECT * FROM vector_scores WHERE round(score, 9) >= 0.3) s ON s.seed_id = e.vec_id
GROUP BY e.vec_id
