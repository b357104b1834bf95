-- The distinct pages that each validation reader read after the export.
SELECT DISTINCT *
FROM (SELECT user_id, user_type, unnest(string_split(history, ', ')) AS page FROM validation_readers)
WHERE page <> ''
