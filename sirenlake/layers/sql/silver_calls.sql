-- The landed calls with a strict time that is not in the future, cleaned.
-- uses: bronze_calls, feed_times, feed_coordinates
WITH calls AS (
    SELECT *,
           regexp_replace(COLUMNS('^(type|address)$'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS "bare_\1"
    FROM bronze_calls
)
SELECT incident_number AS event_id,
       strict_time AS call_datetime,
       IF(type <> '', upper(bare_type), 'UNKNOWN') AS event_type,
       coalesce(bare_address, '') AS address,
       IF(abs(y.degrees) <= 90, y.degrees, NULL) AS latitude,
       IF(abs(x.degrees) <= 180, x.degrees, NULL) AS longitude,
       ingested_at
FROM calls c
JOIN feed_times t ON t.text = c.datetime
LEFT JOIN feed_coordinates y ON y.text = c.latitude
LEFT JOIN feed_coordinates x ON x.text = c.longitude
WHERE strict_time <= TIMESTAMP '2026-01-02'
