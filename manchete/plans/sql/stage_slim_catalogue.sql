-- uses: enriched_articles
SELECT page, (issued_at AT TIME ZONE 'UTC')::DATE AS issued_date, a.section,
       coalesce(r.section_group, 'Outro') AS section_group, keywords
FROM enriched_articles a LEFT JOIN first_rules r ON r.section = a.section AND r.taxonomy = 'extended'
