-- Both per-capita tables side by side.
-- uses: crime_per_capita, calls_per_capita
SELECT neighborhood_name, total_population, total_crimes, total_911_calls, crime_rate_per_10k,
       calls_rate_per_10k, total_911_calls / nullif(total_crimes, 0) AS calls_per_crime
FROM crime_per_capita JOIN calls_per_capita USING (neighborhood_name, total_population)
