-- Every raw row of the three sources under its first matching outcome.
-- uses: feed_deliveries, crime_quarantine, checked_census
WITH outcomes AS (
    SELECT feed,
           CASE
               WHEN lacks_field THEN 'missing_field'
               WHEN lenient_time IS NULL THEN 'unreadable_time'
               WHEN 1 < row_number() OVER (
                   PARTITION BY feed, record_key, lenient_time IS NULL
                   ORDER BY received_at, d.delivery_id) THEN 'repeat'
               WHEN strict_time IS NULL THEN 'bad_time'
               WHEN strict_time > TIMESTAMP '2026-01-02' THEN 'future'
               ELSE coalesce(reason, 'passed')
           END AS outcome
    FROM feed_deliveries d LEFT JOIN crime_quarantine ON feed = 'crime' AND offense_id = record_key
    UNION ALL
    SELECT 'population', outcome FROM checked_census
)
SELECT feed, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM outcomes
GROUP BY feed, outcome
