-- The first message of each topic and key that can land.
-- uses: decode_messages, message_objects
SELECT topic, record_key, message_id, time_text, payload, received_at AS ingested_at,
       max(received_at) OVER (PARTITION BY topic, record_key) AS last_seen_at
FROM decode_messages JOIN message_objects USING (message_id, topic)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY topic, record_key ORDER BY received_at, message_id) = 1
