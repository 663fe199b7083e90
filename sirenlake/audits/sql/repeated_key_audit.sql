-- The keys with more than one raw row.
WITH keyed AS (
    SELECT 'calls' AS feed, incident_number AS record_key, delivery_id, received_at,
           [*COLUMNS(* EXCLUDE (delivery_id, received_at))] AS content
    FROM dispatch_calls
    UNION ALL
    SELECT 'crime', offense_id, delivery_id, received_at,
           [*COLUMNS(* EXCLUDE (delivery_id, received_at))]
    FROM crime_reports
)
SELECT feed, record_key, count(*) AS row_count, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT content) AS versions,
       min(received_at) AT TIME ZONE 'UTC' AS first_received_at,
       max(received_at) AT TIME ZONE 'UTC' AS last_received_at
FROM keyed
WHERE record_key <> ''
GROUP BY ALL
HAVING count(*) > 1
