-- uses: events_by_section
SELECT date_trunc('hour', read_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, section,
       count(*) AS read_count, count(*) FILTER (user_type = 'Logged') AS logged_reads,
       coalesce(sum(number_of_clicks), 0)::BIGINT AS total_clicks
FROM events_by_section
WHERE read_at IS NOT NULL
GROUP BY ALL
