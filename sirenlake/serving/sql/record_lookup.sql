-- How far each key got that was delivered in the last week.
-- uses: feed_deliveries, feed_times, bronze_calls, bronze_crime, crime_quarantine
-- uses: fact_calls, fact_crime
WITH wanted AS (
    SELECT DISTINCT feed, record_key FROM feed_deliveries
    WHERE record_key <> '' AND received_at >= TIMESTAMP '2025-12-25'
), landed AS (
    SELECT 'calls' AS feed, incident_number AS record_key,
           IF(strict_time IS NULL, 'bad_time', 'future') AS reason,
           delivery_id, datetime AS time_text, ingested_at, last_seen_at
    FROM bronze_calls JOIN feed_times ON text = datetime
    UNION ALL
    SELECT 'crime', offense_id, reason, b.delivery_id, report_date_time, b.ingested_at, last_seen_at
    FROM bronze_crime b LEFT JOIN crime_quarantine USING (offense_id)
), facts AS (
    SELECT 'calls' AS feed, event_id AS record_key, call_datetime AS event_time,
           event_type AS category, neighborhood_name AS area
    FROM fact_calls
    UNION ALL
    SELECT 'crime', offense_id, report_date_time, offense_category, neighborhood FROM fact_crime
)
SELECT feed, record_key,
       CASE
           WHEN event_time IS NOT NULL THEN 'gold'
           WHEN delivery_id IS NOT NULL THEN 'bronze'
           ELSE 'none'
       END AS reached,
       IF(event_time IS NULL, reason, NULL) AS reason,
       delivery_id, time_text, ingested_at, last_seen_at, event_time, category, area
FROM wanted LEFT JOIN landed USING (feed, record_key) LEFT JOIN facts USING (feed, record_key)
