-- The crime deliveries that have a key and a leniently readable time.
-- uses: feed_times
SELECT d.* EXCLUDE (received_at), received_at AT TIME ZONE 'UTC' AS ingested_at
FROM crime_reports d JOIN feed_times t ON t.text = d.report_date_time
WHERE offense_id <> '' AND lenient_time IS NOT NULL
