-- uses: prepare_interactions
SELECT * FROM prepare_interactions WHERE user_type = 'Logged'
