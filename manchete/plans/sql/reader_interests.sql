-- uses: prepare_interactions, top_keywords
WITH sections AS (
    SELECT user_id, user_type, sum(reads)::BIGINT AS read_count,
           first(section ORDER BY reads DESC, section) AS top_section,
           max(reads) / sum(reads) AS section_share
    FROM (SELECT user_id, user_type, section, count(*) AS reads FROM prepare_interactions GROUP BY ALL)
    GROUP BY ALL
), section_groups_read AS (
    SELECT user_id, user_type, first(section_group ORDER BY reads DESC, section_group) AS top_group
    FROM (SELECT user_id, user_type, section_group, count(*) AS reads FROM prepare_interactions GROUP BY ALL)
    GROUP BY ALL
), keywords_met AS (
    SELECT user_id, user_type, list(keyword ORDER BY pages DESC, keyword)[:5] AS keywords
    FROM (
        SELECT user_id, user_type, keyword, count(DISTINCT page) AS pages
        FROM prepare_interactions
        JOIN (SELECT page, unnest(keywords) AS keyword FROM top_keywords) USING (page)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(keywords, []) AS keywords)
FROM sections
JOIN section_groups_read USING (user_id, user_type)
LEFT JOIN keywords_met USING (user_id, user_type)
