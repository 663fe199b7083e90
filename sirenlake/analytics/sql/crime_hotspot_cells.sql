-- The Getis-Ord score of every cell with a crime.
-- uses: mapped_crimes
WITH cells AS (
    SELECT floor(latitude * 500)::INT AS cell_row, floor(longitude * 500)::INT AS cell_col,
           count(*) AS crime_count, count(*) OVER () AS n, avg(count(*)) OVER () AS m,
           stddev_pop(count(*)) OVER () AS s
    FROM mapped_crimes
    GROUP BY 1, 2
), surrounded AS (
    SELECT c.*, sum(o.crime_count)::BIGINT AS nearby_crimes, count(*) AS w
    FROM cells c
    JOIN cells o ON o.cell_row BETWEEN c.cell_row - 1 AND c.cell_row + 1
                AND o.cell_col BETWEEN c.cell_col - 1 AND c.cell_col + 1
    GROUP BY ALL
)
SELECT cell_row, cell_col, crime_count, nearby_crimes,
       IF(s > 0 AND w < n, (nearby_crimes - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), NULL)
           AS z_score,
       coalesce(z_score >= 1.96, false) AS is_hot
FROM surrounded
