-- Each message of the feeds' topics once, with its payload as `object` if that is a JSON object.
SELECT DISTINCT message_id, topic, received_at AT TIME ZONE 'UTC' AS received_at, payload,
       IF(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
FROM topic_messages
WHERE topic IN ('bronze_911_calls', 'bronze_crime_reports')
