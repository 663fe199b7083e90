-- One row per clean crime with its keys.
-- uses: clean_crime
SELECT offense_id,
       strftime(report_date_time, '%Y%m%d%H')::BIGINT AS time_id,
       md5(precinct || '|' || sector || '|' || beat || '|' || neighborhood)[:16] AS location_id,
       md5(nibrs_offense_code || '|' || offense_category)[:16] AS offense_dim_id,
       report_date_time,
       year(report_date_time)::INT AS year,
       month(report_date_time)::INT AS month,
       offense_category, neighborhood, is_shooting
FROM clean_crime
