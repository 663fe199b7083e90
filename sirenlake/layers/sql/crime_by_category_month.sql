-- Crimes per category and month.
-- uses: fact_crime
SELECT offense_category, year, month, count(*) AS crime_count FROM fact_crime GROUP BY ALL
