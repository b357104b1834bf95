-- The dot product of every two usable vectors of one width, in both orders.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS factors
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT a.vec_id AS seed_id, b.vec_id, list_dot_product(a.factors, b.factors) AS score
FROM usable a JOIN usable b ON len(a.factors) = len(b.factors) AND a.vec_id <> b.vec_id
