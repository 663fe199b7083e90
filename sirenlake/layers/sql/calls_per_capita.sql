-- Calls per 10,000 residents of each census area.
-- uses: dim_demographics, fact_calls
SELECT neighborhood_name, total_population, count(event_id) AS total_911_calls,
       round_even(total_911_calls / total_population * 10000, 2) AS calls_rate_per_10k
FROM dim_demographics LEFT JOIN fact_calls USING (neighborhood_name)
GROUP BY neighborhood_name, total_population
