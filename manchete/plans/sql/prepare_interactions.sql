-- uses: stream_interactions
SELECT * FROM stream_interactions QUALIFY count(*) OVER (PARTITION BY user_type, section) > 1
