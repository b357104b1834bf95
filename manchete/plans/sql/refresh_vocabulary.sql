-- uses: upsert_catalogue, vocabulary_idf
WITH recounted AS (
    SELECT term, count(*) AS df FROM upsert_catalogue JOIN body_terms ON body_hash = md5(body) GROUP BY term
)
SELECT term, coalesce(v.df, 0) AS df_before, coalesce(r.df, 0) AS df_after,
       ln((1 + (SELECT count(*) FROM upsert_catalogue)) / (1 + r.df)) + 1 AS idf_after
FROM vocabulary_idf v FULL JOIN recounted r USING (term)
