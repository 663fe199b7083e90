-- The answers to the requests of the overview of 2024.
-- uses: fact_crime, fact_calls, dim_offense, safety_profile
SELECT 'fact_crime' AS table_name, offense_id AS row_key,
       report_date_time, offense_category, neighborhood, is_shooting
FROM fact_crime WHERE year = 2024
UNION ALL BY NAME
SELECT 'fact_calls' AS table_name, event_id AS row_key,
       call_datetime, event_type, address, neighborhood_name
FROM fact_calls WHERE year = 2024
UNION ALL BY NAME
SELECT 'dim_offense' AS table_name, offense_dim_id AS row_key,
       offense_category, offense_sub_category, nibrs_group
FROM dim_offense
UNION ALL BY NAME
SELECT 'safety_profile' AS table_name, neighborhood_name AS row_key,
       neighborhood_name, crime_rate_per_10k
FROM safety_profile WHERE total_crimes > 0 OR total_911_calls > 0
