SELECT request_id, event_id, e.page AS last_page, read_at AS last_read_at
FROM feed_requests r
LEFT JOIN read_events e
       ON e.user_id = r.user_id AND e.page IS NOT NULL
      AND read_at <= requested_at AND received_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY read_at DESC, event_id DESC) = 1
