-- uses: distinct_events
WITH periods AS (
    SELECT to_timestamp((floor(epoch_us(read_at) / 21600e6) - unnest(range(4))) * 21600) AS period_start, page
    FROM distinct_events
    WHERE page IS NOT NULL AND read_at IS NOT NULL
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, page) AS rank, page,
       count(*) AS read_count
FROM periods
GROUP BY period_start, page
QUALIFY rank <= 5
