-- uses: candidate_pool
WITH audiences AS (
    SELECT section, page, count(DISTINCT user_id) AS readers FROM candidate_pool GROUP BY ALL
), details AS (
    SELECT page, {'id': page, 'url': url, 'title': title, 'conteudo': body} AS shown
    FROM articles
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY url, title, body) = 1
)
SELECT section, list(shown ORDER BY readers DESC, page)[:5] AS recommendations
FROM audiences JOIN details USING (page)
GROUP BY section
