-- uses: longest_time
SELECT *, (normalized_time + normalized_scroll) / 2 AS weight
FROM (
    SELECT user_id, pos, page, time_on_page / (FROM longest_time) AS normalized_time,
           scroll_percentage / 100 AS normalized_scroll
    FROM logged_interactions
)
