-- uses: distinct_events
WITH gaps AS (
    SELECT *, epoch_us(read_at) - epoch_us(lag(read_at) OVER in_order) > 1800e6 AS opens
    FROM distinct_events
    WHERE user_id IS NOT NULL AND page IS NOT NULL AND read_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY read_at, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY read_at, event_id) AS session
    FROM gaps
)
SELECT user_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS read_count,
       last(page ORDER BY read_at, event_id) AS last_page
FROM numbered
GROUP BY user_id, session
