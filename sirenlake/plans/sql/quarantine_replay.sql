-- What becomes of the future-dated records a month later.
-- uses: bronze_calls, feed_times, checked_crime
WITH landed AS (
    SELECT 'calls' AS feed, incident_number AS record_key, strict_time AS event_time,
           NULL AS content_reason
    FROM bronze_calls JOIN feed_times ON text = datetime
    UNION ALL
    SELECT 'crime', offense_id, report_date_time, content_reason FROM checked_crime WHERE landed
)
SELECT feed, record_key, event_time,
       IF(event_time > TIMESTAMP '2026-02-02', 'future', coalesce(content_reason, 'released'))
           AS outcome
FROM landed
WHERE event_time > TIMESTAMP '2026-01-02'
