-- The newest census figures of each area.
-- uses: silver_population
SELECT * FROM silver_population
QUALIFY acs_year = max(acs_year) OVER (PARTITION BY neighborhood_name)
