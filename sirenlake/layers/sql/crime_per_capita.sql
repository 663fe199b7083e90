-- Crimes per 10,000 residents of each census area.
-- uses: dim_demographics, area_crimes
SELECT neighborhood_name, total_population, count(offense_id) AS total_crimes,
       round_even(total_crimes / total_population * 10000, 2) AS crime_rate_per_10k
FROM dim_demographics LEFT JOIN area_crimes USING (neighborhood_name)
GROUP BY neighborhood_name, total_population
