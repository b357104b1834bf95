-- uses: prepare_interactions
SELECT *, sum(read_count) OVER (PARTITION BY section_group ORDER BY age_days)
          / sum(read_count) OVER (PARTITION BY section_group) AS cumulative_share
FROM (
    SELECT section_group, floor((epoch_us(read_at) - epoch_us(issued)) / 86400e6)::BIGINT AS age_days,
           count(*) AS read_count
    FROM prepare_interactions
    WHERE read_at IS NOT NULL AND issued IS NOT NULL
    GROUP BY ALL
)
