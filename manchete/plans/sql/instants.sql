-- Each text of a publication or revision time that names a real instant.
SELECT text, try_cast(text AS TIMESTAMPTZ) AS instant
FROM (
    SELECT unnest([issued, modified]) AS text FROM articles
    UNION
    SELECT unnest([issued, modified]) FROM article_updates
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3]):[0-5]\d')
  AND text NOT LIKE '0000%'
