-- uses: distinct_events, logged_interactions
SELECT user_id, page, count(*) AS read_count, avg(number_of_clicks) AS mean_clicks
FROM (
    SELECT user_id, page, number_of_clicks FROM logged_interactions
    UNION ALL
    SELECT user_id, page, number_of_clicks FROM distinct_events WHERE user_type = 'Logged'
)
WHERE user_id IS NOT NULL AND page IS NOT NULL AND number_of_clicks IS NOT NULL
GROUP BY ALL
