-- uses: interaction_matrix
WITH cells AS (
    SELECT user_id, page, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY page)) AS unit
    FROM interaction_matrix
    WHERE weight > 0
), pairs AS (
    SELECT a.page AS seed, b.page, count(*) AS shared_readers, sum(a.unit * b.unit) AS score
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.page <> b.page
    GROUP BY ALL
)
SELECT seed, row_number() OVER (PARTITION BY seed ORDER BY round(score, 9) DESC, page) AS rank, page,
       shared_readers, score
FROM pairs
QUALIFY rank <= 5
