-- The keywords of every body that has terms, by the vocabulary of the export.
-- uses: vocabulary_idf
WITH scored AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM articles)) / (1 + coalesce(df, 0))) + 1) AS score
    FROM body_terms LEFT JOIN vocabulary_idf USING (term)
)
SELECT body_hash, list(term ORDER BY round(score, 9) DESC, term)[:5] AS keywords,
       count(*) - count(df) AS new_terms
FROM scored
GROUP BY body_hash
