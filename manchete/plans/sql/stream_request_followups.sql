-- uses: distinct_events
SELECT request_id, count(event_id) AS followup_count, first(e.page ORDER BY read_at, event_id) AS first_page
FROM feed_requests r
LEFT JOIN distinct_events e
       ON e.user_id = r.user_id AND e.page IS NOT NULL
      AND read_at > requested_at AND read_at <= requested_at + INTERVAL 30 MINUTES
GROUP BY request_id
