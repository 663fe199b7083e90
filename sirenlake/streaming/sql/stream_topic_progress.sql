-- The offsets seen in each topic partition.
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset,
       count(DISTINCT log_offset) AS messages, count(*) - messages AS replayed,
       next_offset - first_offset - messages AS missing,
       max(received_at) AT TIME ZONE 'UTC' AS last_received_at
FROM topic_messages
GROUP BY topic, partition_no
