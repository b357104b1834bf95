-- uses: body_terms
SELECT term, count(*) AS df, sum(term_count)::BIGINT AS occurrences,
       ln((1 + (SELECT count(*) FROM articles)) / (1 + count(*))) + 1 AS idf
FROM articles JOIN body_terms ON body_hash = md5(body)
GROUP BY term
