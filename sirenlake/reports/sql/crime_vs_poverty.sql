-- Poverty share and crime rate of each active area, with their correlation.
-- uses: active_areas
SELECT neighborhood_name, poverty_pct, crime_rate_per_10k, total_population,
       median_household_income,
       nullif(corr(poverty_pct, crime_rate_per_10k) OVER (), 'NaN') AS correlation
FROM active_areas
WHERE poverty_pct IS NOT NULL
