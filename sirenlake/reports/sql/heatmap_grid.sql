-- Calls per hour, with one column per weekday.
-- uses: silver_calls
SELECT hour(call_datetime)::INT AS hour,
       count(*) FILTER (dayname(call_datetime) = 'Sunday') AS sunday,
       count(*) FILTER (dayname(call_datetime) = 'Monday') AS monday,
       count(*) FILTER (dayname(call_datetime) = 'Tuesday') AS tuesday,
       count(*) FILTER (dayname(call_datetime) = 'Wednesday') AS wednesday,
       count(*) FILTER (dayname(call_datetime) = 'Thursday') AS thursday,
       count(*) FILTER (dayname(call_datetime) = 'Friday') AS friday,
       count(*) FILTER (dayname(call_datetime) = 'Saturday') AS saturday
FROM silver_calls
GROUP BY ALL
