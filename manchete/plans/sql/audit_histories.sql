-- uses: history_entries
WITH entries AS (
    SELECT row_id, bool_or(read_at IS NULL) AS bad_time, count(DISTINCT page) < count(page) AS reread,
           bool_or(number_of_clicks IS NULL OR time_on_page IS NULL
                   OR scroll_percentage IS NULL OR page_visits_count IS NULL) AS bad_number
    FROM history_entries
    GROUP BY row_id
), readers AS (
    SELECT user_id, count(*) AS copies FROM reader_histories GROUP BY user_id
), problems AS (
    SELECT user_id, unnest([
        CASE WHEN ragged THEN 'ragged' END,
        CASE WHEN user_type IS NULL OR user_type NOT IN ('Logged', 'Non-Logged') THEN 'odd_type' END,
        CASE WHEN copies > 1 THEN 'repeated_reader' END,
        CASE WHEN history_size IS DISTINCT FROM if(history IS NULL, 0, len(pages)) THEN 'wrong_size' END,
        CASE WHEN history IS NOT NULL AND bad_time THEN 'bad_time' END,
        CASE WHEN history IS NOT NULL AND bad_number THEN 'bad_number' END,
        CASE WHEN history IS NOT NULL AND reread THEN 'reread' END
    ]) AS problem
    FROM split_histories JOIN readers USING (user_id) LEFT JOIN entries USING (row_id)
)
SELECT user_id, problem, count(*) AS row_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
