-- The busiest hour of the week.
-- uses: silver_calls
SELECT hour(call_datetime)::INT AS hour, (dayofweek(call_datetime) + 1)::INT AS day_of_week,
       dayname(call_datetime) AS day_name, count(*) AS call_count
FROM silver_calls
GROUP BY ALL
ORDER BY call_count DESC, hour, day_of_week
LIMIT 1
