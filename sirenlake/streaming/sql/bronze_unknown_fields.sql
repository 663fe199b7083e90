-- Every leaf of the kept messages' fields that are no columns of their feed.
-- uses: stream_bronze_landing, message_field_drift
WITH RECURSIVE nodes AS (
    SELECT topic, record_key, '' AS path, payload::JSON AS node FROM stream_bronze_landing
    UNION ALL
    SELECT topic, record_key, path || step, json_extract(node, step)
    FROM (
        SELECT *, '/' || replace(replace(name, '~', '~0'), '/', '~1') AS step
        FROM (
            SELECT *,
                   unnest(list_distinct(json_keys(node))
                       || range(json_array_length(node)::BIGINT)::VARCHAR[]) AS name
            FROM nodes
        )
    )
    WHERE path <> ''
       OR topic || step NOT IN (
           SELECT topic || '/' || field_name FROM message_field_drift WHERE known)
), typed AS (
    SELECT *,
           CASE
               WHEN json_type(node) = 'VARCHAR' THEN 'string'
               WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
               ELSE lower(coalesce(json_type(node), 'NULL'))
           END AS kind
    FROM nodes
    WHERE coalesce(len(json_keys(node)) + json_array_length(node), 0) = 0
)
SELECT topic, record_key, path, kind,
       IF(kind IN ('string', 'boolean'), node ->> '$', NULL) AS text_value,
       IF(kind = 'number', node ->> '$', NULL)::DOUBLE AS number_value
FROM typed
