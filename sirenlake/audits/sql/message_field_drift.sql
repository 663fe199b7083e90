-- Every top-level field of each topic's messages.
-- uses: message_objects
WITH known AS (
    SELECT 'bronze_911_calls' AS topic, column_name FROM (DESCRIBE dispatch_calls)
    UNION ALL SELECT 'bronze_crime_reports', column_name FROM (DESCRIBE crime_reports)
), taken AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_total
    FROM message_objects WHERE object IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM taken
)
SELECT f.topic, field_name, column_name IS NOT NULL AS known, count(*) AS messages,
       count(*) FILTER ((object ->> field_name) IS NULL) AS null_values,
       count(*) / topic_total AS share,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM fields f
LEFT JOIN known k ON k.topic = f.topic AND column_name = field_name
    AND column_name NOT IN ('delivery_id', 'received_at')
GROUP BY f.topic, field_name, column_name, topic_total
