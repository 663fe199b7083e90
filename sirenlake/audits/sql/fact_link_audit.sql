-- The facts that lack a dimension key, and those whose key the dimension lacks.
-- uses: fact_crime, fact_calls, dim_location, dim_offense, dim_neighborhood
SELECT 'fact_crime' AS fact_table, 'location_id' AS link, count(*) AS facts,
       count(*) - count(f.location_id) AS without_key,
       count(f.location_id) - count(d.location_id) AS dangling
FROM fact_crime f LEFT JOIN dim_location d USING (location_id)
UNION ALL
SELECT 'fact_crime', 'offense_dim_id', count(*), count(*) - count(f.offense_dim_id),
       count(f.offense_dim_id) - count(d.offense_dim_id)
FROM fact_crime f LEFT JOIN dim_offense d USING (offense_dim_id)
UNION ALL
SELECT 'fact_calls', 'neighborhood_name', count(*), count(*) - count(f.neighborhood_name),
       count(f.neighborhood_name) - count(d.neighborhood_name)
FROM fact_calls f LEFT JOIN dim_neighborhood d USING (neighborhood_name)
