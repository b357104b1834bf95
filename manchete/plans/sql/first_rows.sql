SELECT row_number() OVER (ORDER BY page, url NULLS LAST, issued NULLS LAST, title NULLS LAST) AS rank,
       page, url, issued, title
FROM articles
QUALIFY rank <= 5
