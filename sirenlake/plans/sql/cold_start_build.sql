-- The number of rows in each main table.
-- uses: bronze_calls, bronze_crime, bronze_population, silver_crime, dim_offense
-- uses: calls_by_hour_day, crime_by_category_month, crime_trend_monthly, safety_profile
SELECT 'bronze_calls' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM bronze_calls
UNION ALL SELECT 'bronze_crime', 'bronze', count(*) FROM bronze_crime
UNION ALL SELECT 'bronze_population', 'bronze', count(*) FROM bronze_population
UNION ALL SELECT 'silver_calls', 'silver', count(*) FROM silver_calls
UNION ALL SELECT 'silver_crime', 'silver', count(*) FROM silver_crime
UNION ALL SELECT 'silver_population', 'silver', count(*) FROM silver_population
UNION ALL SELECT 'dim_location', 'gold', count(*) FROM dim_location
UNION ALL SELECT 'dim_offense', 'gold', count(*) FROM dim_offense
UNION ALL SELECT 'dim_demographics', 'gold', count(*) FROM dim_demographics
UNION ALL SELECT 'dim_neighborhood', 'gold', count(*) FROM dim_neighborhood
UNION ALL SELECT 'fact_crime', 'gold', count(*) FROM fact_crime
UNION ALL SELECT 'fact_calls', 'gold', count(*) FROM fact_calls
UNION ALL SELECT 'calls_by_hour_day', 'gold', count(*) FROM calls_by_hour_day
UNION ALL SELECT 'crime_by_category_month', 'gold', count(*) FROM crime_by_category_month
UNION ALL SELECT 'crime_trend_monthly', 'gold', count(*) FROM crime_trend_monthly
UNION ALL SELECT 'crime_per_capita', 'gold', count(*) FROM crime_per_capita
UNION ALL SELECT 'calls_per_capita', 'gold', count(*) FROM calls_per_capita
UNION ALL SELECT 'safety_profile', 'gold', count(*) FROM safety_profile
