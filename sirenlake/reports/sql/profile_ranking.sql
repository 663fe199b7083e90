-- The active areas by crime rate.
-- uses: active_areas
SELECT neighborhood_name,
       (row_number() OVER (ORDER BY crime_rate_per_10k DESC, neighborhood_name))::INT AS position,
       total_population, total_crimes, shooting_incidents, total_911_calls, crime_rate_per_10k,
       calls_911_rate_per_10k, shooting_rate_per_10k, poverty_pct, median_age,
       median_household_income
FROM active_areas
