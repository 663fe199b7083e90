-- The 15 areas with the highest crime rate and the 15 with the highest call rate.
-- uses: area_rates
SELECT measure, (row_number() OVER highest_first)::INT AS position, neighborhood_name, rate_per_10k
FROM area_rates
WHERE measure <> 'shooting'
WINDOW highest_first AS (PARTITION BY measure ORDER BY rate_per_10k DESC, neighborhood_name)
QUALIFY position <= 15
