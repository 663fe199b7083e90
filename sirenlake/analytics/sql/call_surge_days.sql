-- The days more than three standard deviations above the mean of the 28 before.
-- uses: fact_calls
WITH daily AS (
    SELECT neighborhood_name, call_datetime::DATE AS day, count(*) AS call_count
    FROM fact_calls GROUP BY ALL
), baselines AS (
    SELECT d.*, coalesce(sum(b.call_count), 0) AS total,
           coalesce(sum(b.call_count * b.call_count), 0) AS squares
    FROM daily d
    LEFT JOIN daily b
        ON b.neighborhood_name = d.neighborhood_name AND d.day - b.day BETWEEN 1 AND 28
    WHERE d.neighborhood_name IS NOT NULL AND d.day >= (SELECT min(day) + 28 FROM daily)
    GROUP BY ALL
)
SELECT neighborhood_name, day, call_count, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM baselines
WHERE call_count >= 3
  AND (28 * call_count - total) * abs(28 * call_count - total) > 9 * (28 * squares - total * total)
