-- The counters and marks of the silver and gold loads, resumed from their saved marks.
-- uses: bronze_calls, bronze_crime, silver_calls, silver_crime
WITH marks AS (
    SELECT layer, feed, coalesce(mark_at AT TIME ZONE 'UTC', TIMESTAMP '2020-01-01') AS old_mark
    FROM (VALUES ('silver', 'calls'), ('silver', 'crime'), ('gold', 'calls'), ('gold', 'crime'))
        AS loads(layer, feed)
    LEFT JOIN load_marks USING (layer, feed)
), landed AS (
    SELECT 'calls' AS feed, ingested_at,
           incident_number IN (SELECT event_id FROM silver_calls) AS passes
    FROM bronze_calls
    UNION ALL
    SELECT 'crime', ingested_at, offense_id IN (SELECT offense_id FROM silver_crime)
    FROM bronze_crime
)
SELECT layer, m.feed, old_mark,
       count(*) FILTER (passes) AS processed,
       count(*) FILTER (NOT passes) AS skipped,
       coalesce(max(ingested_at) FILTER (passes), old_mark) AS new_mark,
       coalesce(max(ingested_at), old_mark) AS scanned_through
FROM marks m
LEFT JOIN landed l ON l.feed = m.feed AND ingested_at > old_mark AND (layer = 'silver' OR passes)
GROUP BY layer, m.feed, old_mark
