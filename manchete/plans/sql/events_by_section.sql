-- Each live read of a page that has a section, with the smallest of the page's sections.
-- uses: distinct_events, categorize_articles
SELECT *
FROM distinct_events
JOIN (SELECT page, min(section) AS section FROM categorize_articles GROUP BY page) USING (page)
WHERE section IS NOT NULL
