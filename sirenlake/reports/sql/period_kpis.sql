-- The headline figures of every day, month and year, and of all time.
-- uses: period_summary
WITH incidents AS (
    SELECT report_date_time::DATE::TEXT AS day, true AS is_crime, is_shooting FROM silver_crime
    UNION ALL SELECT call_datetime::DATE::TEXT, false, false FROM silver_calls
), labelled AS (
    SELECT *, unnest(['day', 'month', 'year']) AS period_kind,
           unnest([day, day[:7], day[:4]]) AS period
    FROM incidents
)
SELECT period_kind, period, count(*) FILTER (is_crime) AS total_crimes,
       count(*) FILTER (NOT is_crime) AS total_calls, count(*) FILTER (is_shooting) AS shootings,
       (SELECT areas_covered FROM period_summary) AS areas_covered
FROM labelled
GROUP BY period_kind, period
UNION ALL
SELECT 'all', 'all', * FROM period_summary
