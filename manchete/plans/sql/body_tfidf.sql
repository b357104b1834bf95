-- uses: vocabulary_idf
WITH documents AS (
    SELECT page, row_number() OVER (PARTITION BY page ORDER BY body NULLS LAST) AS copy_no,
           md5(body) AS body_hash
    FROM articles
)
SELECT page, copy_no, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY page, copy_no)) AS tfidf
FROM documents JOIN body_terms USING (body_hash) JOIN vocabulary_idf USING (term)
