-- The headline figures of all time.
-- uses: silver_crime, silver_calls, active_areas
SELECT count(*) AS total_crimes,
       (SELECT count(*) FROM silver_calls) AS total_calls,
       count(*) FILTER (is_shooting) AS shootings,
       (SELECT count(*) FROM active_areas) AS areas_covered
FROM silver_crime
