-- uses: unpack_histories
SELECT page, count(*) - count(event_id) AS history_reads, count(DISTINCT event_id) AS live_reads,
       count(DISTINCT user_id) AS reader_count, page IN (SELECT page FROM article_updates) AS in_updates
FROM (
    SELECT page, user_id, event_id FROM read_events
    UNION ALL
    SELECT page, user_id, NULL FROM unpack_histories
)
WHERE page IS NOT NULL AND page NOT IN (SELECT page FROM articles)
GROUP BY page
