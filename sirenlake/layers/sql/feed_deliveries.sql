-- The raw rows of both feeds in one shape, with their times read.
-- uses: feed_times
WITH deliveries AS (
    SELECT 'calls' AS feed, delivery_id, received_at, incident_number AS record_key,
           datetime AS time_text, latitude, longitude
    FROM dispatch_calls
    UNION ALL
    SELECT 'crime', delivery_id, received_at, offense_id, report_date_time, latitude, longitude
    FROM crime_reports
)
SELECT deliveries.* REPLACE (received_at AT TIME ZONE 'UTC' AS received_at),
       strict_time, lenient_time,
       '' IN (coalesce(record_key, ''), coalesce(time_text, '')) AS lacks_field
FROM deliveries LEFT JOIN feed_times ON text = time_text
