-- Every row of the export, told apart from its repeats by a number.
SELECT row_number() OVER (ORDER BY page, url, issued, modified, title, body, caption) AS row_id, *
FROM articles
