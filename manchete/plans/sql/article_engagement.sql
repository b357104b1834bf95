-- uses: distinct_events
SELECT page, (read_at AT TIME ZONE 'UTC')::DATE AS read_date, count(*) AS read_count,
       count(DISTINCT user_id) AS reader_count, coalesce(sum(number_of_clicks), 0)::BIGINT AS total_clicks,
       median(time_on_page::DOUBLE) AS median_time,
       avg(scroll_percentage) FILTER (isfinite(scroll_percentage)) AS mean_scroll
FROM distinct_events
WHERE page IS NOT NULL AND read_at IS NOT NULL
GROUP BY ALL
