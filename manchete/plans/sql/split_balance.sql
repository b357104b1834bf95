-- uses: logged_interactions
WITH sizes AS (
    SELECT section, count(*) AS size, sum(count(*)) OVER () AS total, (total + 49) // 50 AS wanted
    FROM logged_interactions
    WHERE section <> 'ultimas-noticias'
    GROUP BY section
), shares AS (
    SELECT *, wanted * size // total AS whole,
           row_number() OVER (ORDER BY wanted * size % total DESC, section) AS place
    FROM sizes
), quotas AS (
    SELECT *, (whole + (place <= wanted - sum(whole) OVER ())::INT)::BIGINT AS quota FROM shares
)
SELECT section, quota AS sample_rows, size - quota AS rest_rows, quota / wanted AS sample_share,
       (size - quota) / nullif(total - wanted, 0) AS rest_share
FROM quotas
