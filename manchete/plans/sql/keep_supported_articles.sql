-- uses: logged_interactions
SELECT user_id, pos, page, count(*) OVER (PARTITION BY page) AS support
FROM logged_interactions
QUALIFY support >= 5
