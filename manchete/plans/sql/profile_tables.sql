WITH counts AS (
    SELECT 'articles' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM articles
    UNION ALL BY NAME
    SELECT 'reader_histories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM reader_histories
    UNION ALL BY NAME
    SELECT 'validation_readers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM validation_readers
    UNION ALL BY NAME
    SELECT 'read_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(scroll_percentage), NULL, scroll_percentage) AS scroll_percentage)
        FROM read_events
    )
), types AS (
    SELECT table_name, column_name,
           CASE WHEN data_type = 'VARCHAR' THEN 'string'
                WHEN data_type = 'INTEGER' THEN 'int'
                WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
)
SELECT table_name, column_name, data_type, row_count, present_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present_count)
JOIN types USING (table_name, column_name)
