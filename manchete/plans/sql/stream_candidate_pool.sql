-- uses: distinct_events, upsert_catalogue
WITH kept AS (
    SELECT page, coalesce(instant >= max(instant) OVER () - INTERVAL 720 HOURS, false) AS is_recent,
           row_number() OVER (ORDER BY number_of_clicks DESC NULLS LAST, event_id) <= 100
               AND number_of_clicks IS NOT NULL AS is_popular
    FROM distinct_events JOIN upsert_catalogue USING (page) LEFT JOIN instants ON text = issued
    WHERE user_type = 'Non-Logged'
)
SELECT page, bool_or(is_recent) AS recent, bool_or(is_popular) AS popular, count(*) AS read_count
FROM kept
GROUP BY page
HAVING recent OR popular
