-- Each census area with the mean position of its locations, or else its fallback centroid.
-- uses: dim_demographics, dim_location, bridge_pairs
WITH measured AS (
    SELECT dst_area AS area,
           round_even(sum(latitude::DECIMAL(30, 14))::DOUBLE / count(*), 6) AS lat,
           round_even(sum(longitude::DECIMAL(30, 14))::DOUBLE / count(*), 6) AS lon
    FROM dim_location JOIN bridge_pairs ON src_area = neighborhood
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
)
SELECT neighborhood_name, acs_year, total_population, median_age, median_household_income,
       poverty_pct, white_pct, black_pct, hispanic_pct, total_housing_units,
       coalesce(m.lat, f.lat) AS lat, coalesce(m.lon, f.lon) AS lon
FROM dim_demographics
LEFT JOIN measured m ON m.area = neighborhood_name
LEFT JOIN fallback_centroids f ON f.area = neighborhood_name
