-- uses: categorize_articles, unpack_histories
SELECT p.section, p.section_group AS basic_group, coalesce(r.section_group, 'Outro') AS extended_group,
       p.section_group <> coalesce(r.section_group, 'Outro') AS changed,
       count(DISTINCT page) AS page_count, count(pos) AS read_count
FROM (SELECT DISTINCT page, section, section_group FROM categorize_articles WHERE section IS NOT NULL) p
LEFT JOIN unpack_histories USING (page)
LEFT JOIN first_rules r ON r.section = p.section AND r.taxonomy = 'extended'
GROUP BY ALL
