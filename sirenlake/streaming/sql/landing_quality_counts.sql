-- What became of each topic's messages, and every message that was rejected.
-- uses: decode_messages, stream_bronze_landing
WITH received AS (
    SELECT * FROM decode_messages JOIN topic_messages USING (topic, message_id)
), coordinates AS (
    SELECT topic, unnest([90, 180]) AS bound,
           regexp_replace(
               unnest([latitude, longitude]), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM decode_messages SEMI JOIN stream_bronze_landing USING (topic, message_id)
), counted AS (
    SELECT topic, 'total' AS measure, 1 AS amount FROM received
    UNION ALL SELECT topic, IF(status = 'ok', 'duplicate', status), 1 FROM received
    UNION ALL SELECT topic, unnest(['landed', 'duplicate']), unnest([1, -1]) FROM stream_bronze_landing
    UNION ALL
    SELECT topic, 'range_warning', 1 FROM coordinates
    WHERE regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
      AND coalesce(abs(try_cast(bare AS DOUBLE)) > bound, true)
    UNION ALL
    SELECT topic,
           unnest(['total', 'corrupt', 'missing_field', 'unreadable_time', 'landed', 'duplicate',
                   'range_warning']),
           0
    FROM (VALUES ('bronze_911_calls'), ('bronze_crime_reports')) topics(topic)
)
SELECT topic, measure, 'all' AS message, sum(amount)::BIGINT AS amount, NULL AS payload
FROM counted GROUP BY topic, measure
UNION ALL
SELECT topic, status, message_id::VARCHAR, count(*), payload
FROM received WHERE status <> 'ok' GROUP BY ALL
