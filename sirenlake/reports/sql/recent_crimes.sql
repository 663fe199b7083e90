-- The 100 newest crimes of each year.
-- uses: fact_crime
SELECT year, (row_number() OVER newest_first)::INT AS position,
       offense_id, report_date_time, offense_category, neighborhood, is_shooting
FROM fact_crime
WINDOW newest_first AS (PARTITION BY year ORDER BY report_date_time DESC, offense_id DESC)
QUALIFY position <= 100
