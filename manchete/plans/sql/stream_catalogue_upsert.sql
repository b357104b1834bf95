-- uses: upsert_catalogue, url_labels, body_keywords
SELECT page, update_id, c.url, modified, section, section_group, coalesce(keywords, []) AS keywords
FROM upsert_catalogue c
JOIN url_labels u ON c.url IS NOT DISTINCT FROM u.url
LEFT JOIN body_keywords ON body_hash = md5(body)
