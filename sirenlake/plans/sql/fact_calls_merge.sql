-- The stored call facts after merging in the calls that arrived past the gold mark.
-- uses: fact_calls, silver_calls
WITH changes AS (
    SELECT f.* FROM fact_calls f JOIN silver_calls USING (event_id)
    WHERE ingested_at > coalesce(
        (SELECT mark_at AT TIME ZONE 'UTC' FROM load_marks WHERE layer = 'gold' AND feed = 'calls'),
        TIMESTAMP '2020-01-01')
)
SELECT event_id, c.call_datetime, c.event_type, c.address, c.latitude, c.longitude,
       c.neighborhood_name,
       coalesce(created_at AT TIME ZONE 'UTC', TIMESTAMP '2026-01-01') AS created_at,
       IF(s.event_id IS NULL, 'inserted', 'updated') AS action
FROM changes c LEFT JOIN stored_call_facts s USING (event_id)
UNION ALL
SELECT event_id, call_datetime AT TIME ZONE 'UTC', event_type, address, latitude, longitude,
       neighborhood_name, created_at AT TIME ZONE 'UTC', 'kept'
FROM stored_call_facts ANTI JOIN changes USING (event_id)
