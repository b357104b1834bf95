-- uses: history_entries
SELECT * EXCLUDE (row_id) FROM history_entries
