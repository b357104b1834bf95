-- uses: distinct_events, labelled_articles
SELECT event_id, user_id, page, row_id IS NOT NULL AS matched, title, section, section_group
FROM distinct_events LEFT JOIN labelled_articles USING (page)
WHERE section IS DISTINCT FROM 'ultimas-noticias'
