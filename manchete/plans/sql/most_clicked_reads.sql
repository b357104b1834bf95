-- uses: ranked_reads
SELECT * EXCLUDE (recent) FROM ranked_reads WHERE user_type = 'Non-Logged' AND rank <= 100
