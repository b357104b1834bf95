-- Every row of the export with its labels and keywords.
-- uses: labelled_articles, body_keywords
SELECT a.*, coalesce(keywords, []) AS keywords
FROM labelled_articles a LEFT JOIN body_keywords ON body_hash = md5(body)
