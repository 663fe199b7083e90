-- The key, time and position of each message, and whether it can land.
-- uses: message_objects
WITH fields AS (
    SELECT *,
           object ->> IF(topic = 'bronze_911_calls', 'incident_number', 'offense_id') AS record_key,
           object ->> IF(topic = 'bronze_911_calls', 'datetime', 'report_date_time') AS time_text,
           rtrim(regexp_replace(time_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'Z')
               AS bare,
           IF(bare[20] IN ('+', '-'), bare[:19], bare) AS form
    FROM message_objects
)
SELECT message_id, topic,
       CASE
           WHEN object IS NULL THEN 'corrupt'
           WHEN '' IN (coalesce(record_key, ''), coalesce(time_text, '')) THEN 'missing_field'
           WHEN regexp_full_match(
                   form, '\d{4}-\d\d?-\d\d?(T([01]?\d|2[0-3])(:[0-5]?\d){2}(\.\d{1,6})?)?')
               AND form NOT LIKE '0000%' AND try_cast(form AS TIMESTAMP) IS NOT NULL THEN 'ok'
           ELSE 'unreadable_time'
       END AS status,
       record_key, time_text, object ->> 'latitude' AS latitude, object ->> 'longitude' AS longitude
FROM fields
