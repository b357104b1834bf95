-- uses: unpack_histories
WITH entries AS (
    SELECT user_id, user_type, epoch_ms(read_at) AS millis, page FROM unpack_histories
    UNION
    SELECT user_id, user_type, floor(epoch_us(read_at) / 1000)::BIGINT, page FROM read_events
)
SELECT user_id, user_type, count(*) AS history_size,
       string_agg(page, ', ' ORDER BY millis, page) AS history,
       string_agg(millis::VARCHAR, ', ' ORDER BY millis) AS timestamp_history
FROM entries
WHERE user_type IN ('Logged', 'Non-Logged') AND user_id IS NOT NULL AND millis IS NOT NULL
  AND page <> '' AND page NOT LIKE '%,%'
GROUP BY ALL
