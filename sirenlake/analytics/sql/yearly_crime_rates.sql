-- Each area's crime rate per year against the latest census up to that year.
-- uses: dim_demographics, silver_population, area_crimes
WITH area_years AS (
    SELECT neighborhood_name,
           unnest((SELECT list(DISTINCT year(report_date_time)::INT) FROM clean_crime)) AS year
    FROM dim_demographics
), counts AS (
    SELECT neighborhood_name, year(report_date_time) AS year, count(*) AS n
    FROM area_crimes GROUP BY ALL
)
SELECT a.neighborhood_name, a.year, acs_year, total_population, coalesce(n, 0) AS total_crimes,
       round_even(total_crimes / total_population * 10000, 2) AS crime_rate_per_10k
FROM area_years a
LEFT JOIN counts USING (neighborhood_name, year)
ASOF LEFT JOIN silver_population p
    ON p.neighborhood_name = a.neighborhood_name AND a.year >= acs_year
