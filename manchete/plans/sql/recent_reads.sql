-- uses: prepare_interactions
SELECT *
FROM prepare_interactions
WHERE user_type = 'Non-Logged'
QUALIFY (issued AT TIME ZONE 'UTC')::DATE >= (max(issued) OVER () AT TIME ZONE 'UTC')::DATE - 30
