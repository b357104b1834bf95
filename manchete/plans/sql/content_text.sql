-- uses: enriched_articles
SELECT page,
       CASE WHEN len(keywords) = 0 THEN labels
            ELSE array_to_string([keyword || ' ' || labels FOR keyword IN keywords], ' ') END AS content
FROM (SELECT *, section || ' ' || section_group AS labels FROM enriched_articles)
WHERE section IS NOT NULL
