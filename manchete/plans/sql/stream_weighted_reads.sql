-- uses: distinct_events, longest_time
SELECT event_id, user_id, page, read_at,
       CASE WHEN isfinite(scroll_percentage)
            THEN 0.5 * time_on_page / (FROM longest_time) + 0.5 * scroll_percentage / 100 END AS weight
FROM distinct_events
WHERE user_id IS NOT NULL AND page IS NOT NULL AND read_at IS NOT NULL
