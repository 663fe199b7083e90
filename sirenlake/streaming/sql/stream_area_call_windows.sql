-- Each call counted in the four hour-long windows that hold it.
-- uses: fact_calls, dim_neighborhood
WITH memberships AS (
    SELECT neighborhood_name,
           time_bucket(INTERVAL 15 MINUTE, call_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM fact_calls
)
SELECT neighborhood_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS call_count, count(*) / total_population * 10000 AS calls_per_10k
FROM memberships JOIN dim_neighborhood USING (neighborhood_name)
GROUP BY neighborhood_name, window_start, total_population
