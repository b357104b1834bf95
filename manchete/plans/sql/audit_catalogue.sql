-- uses: enriched_articles
WITH pages AS (
    SELECT page, count(*) AS copies, count(DISTINCT (url, issued, modified, title, body, caption)) AS versions
    FROM articles
    GROUP BY page
), problems AS (
    SELECT page, unnest([
        CASE WHEN copies > 1 THEN 'repeated_page' END,
        CASE WHEN versions > 1 THEN 'conflicting_page' END,
        CASE WHEN section IS NULL THEN 'no_section' END,
        CASE WHEN issued_at IS NULL THEN 'bad_issued' END,
        CASE WHEN len(keywords) < 5 THEN 'few_terms' END,
        CASE WHEN url IS NULL OR title IS NULL OR body IS NULL THEN 'missing_detail' END
    ]) AS problem
    FROM enriched_articles JOIN pages USING (page)
)
SELECT page, problem, count(*) AS row_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
