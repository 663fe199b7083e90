-- Monthly crimes of the preselected neighborhoods in the preselected categories.
-- uses: silver_crime, trend_choices
WITH preselected AS (SELECT * FROM trend_choices WHERE is_default)
SELECT strftime(report_date_time, '%Y-%m') AS period, neighborhood, count(*) AS crime_count
FROM silver_crime
WHERE neighborhood IN (SELECT choice FROM preselected WHERE field = 'neighborhood')
  AND offense_category IN (SELECT choice FROM preselected WHERE field = 'offense_category')
GROUP BY ALL
