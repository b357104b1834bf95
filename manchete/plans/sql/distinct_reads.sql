SELECT *, count(*) OVER same_read AS copies
FROM read_events
WINDOW same_read AS (
    PARTITION BY user_id, user_type, page, read_at, number_of_clicks, time_on_page, scroll_percentage,
                 page_visits_count
)
QUALIFY row_number() OVER (same_read ORDER BY event_id) = 1
