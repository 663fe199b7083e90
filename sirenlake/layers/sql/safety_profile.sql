-- Demographics, counts and rates of each census area.
-- uses: dim_neighborhood, crime_per_capita, calls_per_capita, area_crimes
WITH shootings AS (
    SELECT neighborhood_name, count(*) AS n FROM area_crimes WHERE is_shooting GROUP BY ALL
)
SELECT neighborhood_name, total_population, median_age, median_household_income, poverty_pct,
       white_pct, black_pct, hispanic_pct, total_housing_units,
       total_crimes, coalesce(n, 0) AS shooting_incidents, total_911_calls,
       crime_rate_per_10k, calls_rate_per_10k AS calls_911_rate_per_10k,
       round_even(shooting_incidents / total_population * 10000, 2) AS shooting_rate_per_10k,
       lat, lon
FROM dim_neighborhood
JOIN crime_per_capita USING (neighborhood_name, total_population)
JOIN calls_per_capita USING (neighborhood_name, total_population)
LEFT JOIN shootings USING (neighborhood_name)
