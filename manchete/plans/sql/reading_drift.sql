-- uses: prepare_interactions, upsert_catalogue, distinct_events, url_labels, instants
WITH live AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, user_type, section, read_at, instant AS issued,
           number_of_clicks, time_on_page, scroll_percentage
    FROM distinct_events
    LEFT JOIN upsert_catalogue c USING (page)
    LEFT JOIN url_labels USING (url)
    LEFT JOIN instants ON text = c.issued
    WHERE user_type IN ('Logged', 'Non-Logged')
), both_sides AS (
    SELECT *, true AS is_live FROM live
    UNION ALL BY NAME
    SELECT *, false AS is_live
    FROM prepare_interactions JOIN (SELECT DISTINCT day, user_type FROM live) USING (user_type)
), observed AS (
    SELECT day, user_type, is_live,
           unnest(['section', 'article_age', 'number_of_clicks', 'time_on_page', 'scroll_percentage']) AS feature,
           unnest([section]) AS label,
           unnest([NULL, epoch_us(read_at) - epoch_us(issued)]) AS age,
           unnest([NULL, NULL, number_of_clicks, time_on_page, scroll_percentage]) AS number
    FROM both_sides
), counted AS (
    SELECT day, user_type, feature, label, age, number,
           count(*) FILTER (NOT is_live AND is_present) AS trained, count(*) FILTER (is_live AND is_present) AS lived
    FROM (SELECT *, label IS NOT NULL OR age IS NOT NULL OR isfinite(number) AS is_present FROM observed)
    GROUP BY ALL
), summed AS (
    SELECT *, sum(trained) OVER series AS train_count, sum(lived) OVER series AS live_count,
           sum(trained) OVER (series ORDER BY age, number) AS trained_so_far,
           sum(lived) OVER (series ORDER BY age, number) AS lived_so_far
    FROM counted
    WINDOW series AS (PARTITION BY day, user_type, feature)
)
SELECT day, user_type, feature, train_count::BIGINT AS train_count, live_count::BIGINT AS live_count,
       CASE WHEN train_count = 0 OR live_count = 0 THEN NULL
            WHEN feature = 'section' THEN sum(abs(trained / train_count - lived / live_count)) / 2
            ELSE max(abs(trained_so_far / train_count - lived_so_far / live_count)) END AS distance
FROM summed
GROUP BY day, user_type, feature, summed.train_count, summed.live_count
