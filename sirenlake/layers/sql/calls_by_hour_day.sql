-- Calls per hour and weekday, from 1 for Sunday.
-- uses: silver_calls
SELECT hour(call_datetime)::INT AS hour, (dayofweek(call_datetime) + 1)::INT AS day_of_week,
       count(*) AS call_count
FROM silver_calls
GROUP BY ALL
