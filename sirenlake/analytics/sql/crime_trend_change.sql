-- Each neighborhood's crimes in every month of the span, with their changes.
-- uses: silver_crime
WITH crimes AS (
    SELECT offense_id, neighborhood, date_trunc('month', report_date_time) AS month
    FROM silver_crime
), calendar AS (
    SELECT neighborhood,
           unnest(generate_series(
               min(min(month)) OVER (), max(max(month)) OVER (), INTERVAL 1 MONTH))
               AS month
    FROM crimes GROUP BY neighborhood
), counts AS (
    SELECT neighborhood, month, count(offense_id) AS n
    FROM calendar LEFT JOIN crimes USING (neighborhood, month)
    GROUP BY ALL
)
SELECT neighborhood, strftime(month, '%Y-%m') AS period, n AS crime_count,
       n - lag(n) OVER history AS month_change,
       (n - lag(n, 12) OVER history) / nullif(lag(n, 12) OVER history, 0) * 100 AS year_change_pct,
       (n + lag(n) OVER history + lag(n, 2) OVER history) / 3 AS mean_3_months
FROM counts
WINDOW history AS (PARTITION BY neighborhood ORDER BY month)
