-- The section and basic group of every URL, the null one included.
-- uses: first_rules
WITH urls AS (
    SELECT url, nullif(regexp_extract(url, '\.com/([^/]+)', 1), '') AS slug
    FROM (SELECT url FROM articles UNION SELECT url FROM article_updates)
), sections AS (
    SELECT url, coalesce(state_code, slug) AS section FROM urls LEFT JOIN section_aliases USING (slug)
)
SELECT url, s.section, coalesce(section_group, 'Outro') AS section_group
FROM sections s LEFT JOIN first_rules r ON r.section = s.section AND r.taxonomy = 'basic'
