-- Crimes and shootings per neighborhood, category and month.
-- uses: fact_crime
SELECT neighborhood, offense_category, year, month,
       count(*) AS crime_count, count(*) FILTER (is_shooting) AS shooting_count
FROM fact_crime
GROUP BY ALL
