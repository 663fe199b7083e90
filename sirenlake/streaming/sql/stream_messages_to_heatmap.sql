-- The landed call messages with a strict time, per hour and weekday.
-- uses: stream_bronze_landing
WITH calls AS (
    SELECT try_cast(time_text AS TIMESTAMP) AS called_at
    FROM stream_bronze_landing
    WHERE topic = 'bronze_911_calls'
      AND regexp_full_match(time_text, '\d{4}-\d\d?-\d\d?(T\d\d?:\d\d?:\d\d?(\.\d{1,6})?)?')
)
SELECT hour(called_at)::INT AS hour, (dayofweek(called_at) + 1)::INT AS day_of_week,
       count(*) AS call_count
FROM calls
WHERE called_at <= TIMESTAMP '2026-01-02'
GROUP BY ALL
