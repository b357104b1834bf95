-- uses: logged_interactions
SELECT user_id, page, count(*) AS read_count, avg(number_of_clicks) AS mean_clicks
FROM logged_interactions
WHERE number_of_clicks IS NOT NULL
GROUP BY ALL
