-- The three rates of each active area, one per row.
-- uses: active_areas
SELECT neighborhood_name, unnest(['crime', 'calls', 'shooting']) AS measure,
       unnest([crime_rate_per_10k, calls_911_rate_per_10k, shooting_rate_per_10k]) AS rate_per_10k,
       lat, lon, total_population
FROM active_areas
