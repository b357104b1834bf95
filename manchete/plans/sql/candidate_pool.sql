-- uses: ranked_reads
SELECT * EXCLUDE (rank, recent) REPLACE (min(pos) AS pos)
FROM ranked_reads
WHERE user_type = 'Non-Logged' AND (recent OR rank <= 100)
GROUP BY ALL
