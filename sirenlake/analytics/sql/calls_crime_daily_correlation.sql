-- The correlation of each area's daily calls and crimes over every day of the span.
-- uses: dim_demographics, fact_calls, area_crimes
WITH span AS (
    SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) AS every_day
    FROM (SELECT call_datetime::DATE AS day FROM fact_calls
          UNION SELECT report_date_time::DATE FROM clean_crime)
), calendar AS (
    SELECT neighborhood_name, unnest((SELECT every_day FROM span))::DATE AS day
    FROM dim_demographics
), calls AS (
    SELECT neighborhood_name, call_datetime::DATE AS day, count(*) AS n FROM fact_calls GROUP BY ALL
), crimes AS (
    SELECT neighborhood_name, report_date_time::DATE AS day, count(*) AS n
    FROM area_crimes GROUP BY ALL
), daily AS (
    SELECT neighborhood_name, day, coalesce(calls.n, 0) AS x, coalesce(crimes.n, 0) AS y
    FROM dim_demographics
    LEFT JOIN calendar USING (neighborhood_name)
    LEFT JOIN calls USING (neighborhood_name, day)
    LEFT JOIN crimes USING (neighborhood_name, day)
)
SELECT neighborhood_name, count(day) AS days, sum(x)::BIGINT AS total_911_calls,
       sum(y)::BIGINT AS total_crimes, count(*) FILTER (x > 0 AND y > 0) AS days_with_both,
       nullif(corr(x, y), 'NaN') AS correlation
FROM daily
GROUP BY ALL
