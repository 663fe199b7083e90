-- The call deliveries that have a key and a leniently readable time.
-- uses: feed_times
SELECT d.* EXCLUDE (received_at), received_at AT TIME ZONE 'UTC' AS ingested_at
FROM dispatch_calls d JOIN feed_times t ON t.text = d.datetime
WHERE incident_number <> '' AND lenient_time IS NOT NULL
