-- Every row of the export with its section, group and instant of publication.
-- uses: article_rows, url_labels, instants
SELECT a.*, section, section_group, instant AS issued_at
FROM article_rows a
JOIN url_labels u ON a.url IS NOT DISTINCT FROM u.url
LEFT JOIN instants ON text = issued
