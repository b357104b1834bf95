-- uses: upsert_catalogue, body_keywords
SELECT page, update_id, coalesce(keywords, []) AS keywords, coalesce(new_terms, 0) AS new_terms
FROM upsert_catalogue LEFT JOIN body_keywords ON body_hash = md5(body)
WHERE action <> 'kept'
