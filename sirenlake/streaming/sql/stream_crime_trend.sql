-- The monthly trend over the latest version of each offense.
-- uses: crime_corrections_upsert
SELECT neighborhood, offense_category, year(report_date_time)::INT AS year,
       month(report_date_time)::INT AS month,
       count(*) AS crime_count, count(*) FILTER (is_shooting) AS shooting_count
FROM crime_corrections_upsert
GROUP BY ALL
