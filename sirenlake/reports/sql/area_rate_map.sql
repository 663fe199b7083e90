-- The three rates of each active area that has a centroid.
-- uses: area_rates
SELECT * FROM area_rates WHERE lat IS NOT NULL AND lon IS NOT NULL
