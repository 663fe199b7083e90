-- Calls and crimes per street block.
-- uses: silver_calls, silver_crime
WITH incidents AS (
    SELECT regexp_replace(upper(address), '^(\d*)\d\d ', '\1XX BLOCK OF ') AS block,
           call_datetime::DATE AS call_day, NULL::DATE AS crime_day, false AS is_shooting
    FROM silver_calls
    UNION ALL SELECT block_address, NULL, report_date_time::DATE, is_shooting FROM silver_crime
)
SELECT block, count(call_day) AS call_count, count(crime_day) AS crime_count,
       count(*) FILTER (is_shooting) AS shooting_count,
       count(DISTINCT call_day) + count(DISTINCT crime_day)
           - count(DISTINCT coalesce(call_day, crime_day)) AS days_with_both
FROM incidents
WHERE block <> ''
GROUP BY block
