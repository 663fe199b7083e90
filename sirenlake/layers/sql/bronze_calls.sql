-- The first usable delivery of each call.
-- uses: usable_calls
SELECT incident_number, * EXCLUDE (incident_number),
       max(ingested_at) OVER (PARTITION BY incident_number) AS last_seen_at
FROM usable_calls
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY ingested_at, delivery_id) = 1
