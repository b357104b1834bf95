-- uses: longest_time
SELECT user_id, page, count(*) AS read_count,
       coalesce(avg(0.5 * time_on_page / (FROM longest_time) + 0.5 * scroll_percentage / 100), 0) AS weight
FROM logged_interactions
GROUP BY user_id, page
