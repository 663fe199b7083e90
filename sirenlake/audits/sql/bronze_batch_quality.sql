-- The outcome of the landing checks per batch.
-- uses: feed_deliveries, feed_coordinates
WITH checked AS (
    SELECT feed, received_at,
           CASE
               WHEN lacks_field THEN 'missing'
               WHEN 1 < row_number() OVER (
                   PARTITION BY feed, received_at, record_key, lacks_field ORDER BY delivery_id)
                   THEN 'duplicate'
               WHEN lenient_time IS NULL THEN 'unreadable'
               ELSE 'passed'
           END AS outcome,
           abs(y.degrees) > 90 OR regexp_full_match(y.bare, '(?i)[+-]?(nan|inf|infinity)') AS bad_y,
           abs(x.degrees) > 180 OR regexp_full_match(x.bare, '(?i)[+-]?(nan|inf|infinity)') AS bad_x
    FROM feed_deliveries
    LEFT JOIN feed_coordinates y ON y.text = latitude
    LEFT JOIN feed_coordinates x ON x.text = longitude
)
SELECT feed, received_at, count(*) AS total,
       count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_time,
       count(*) FILTER (outcome = 'passed') AS passed,
       count(*) FILTER (outcome = 'passed' AND bad_y)
           + count(*) FILTER (outcome = 'passed' AND bad_x) AS range_warnings
FROM checked
GROUP BY ALL
