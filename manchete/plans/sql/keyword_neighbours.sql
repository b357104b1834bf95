-- uses: content_tfidf
SELECT seed, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, page) AS rank, page, score
FROM (
    SELECT a.page AS seed, b.page, sum(a.tfidf * b.tfidf) AS score
    FROM content_tfidf a JOIN content_tfidf b ON a.term = b.term AND a.page <> b.page
    GROUP BY ALL
)
QUALIFY rank <= 5
