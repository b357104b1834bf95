-- uses: instants
SELECT page, url, issued, modified, title, body, caption, update_id,
       CASE WHEN page NOT IN (SELECT page FROM articles) THEN 'inserted'
            WHEN update_id IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT * FROM articles UNION ALL BY NAME SELECT * FROM article_updates)
LEFT JOIN instants ON text = modified
QUALIFY 1 = row_number() OVER (
    PARTITION BY page
    ORDER BY instant DESC NULLS LAST, update_id DESC NULLS LAST, url, title, body, caption, issued, modified
)
