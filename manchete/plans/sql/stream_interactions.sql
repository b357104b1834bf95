-- uses: unpack_histories, labelled_articles
SELECT r.*, issued_at AS issued, section, section_group
FROM unpack_histories r
SEMI JOIN validation_readers USING (user_id, user_type)
JOIN labelled_articles USING (page)
WHERE user_type IN ('Logged', 'Non-Logged') AND section IS NOT NULL
