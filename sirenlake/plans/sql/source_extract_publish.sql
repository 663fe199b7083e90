-- What a fetch from each feed's bronze mark publishes.
-- uses: feed_deliveries
WITH marks AS (
    SELECT f.feed, topic,
           coalesce(mark_at AT TIME ZONE 'UTC', TIMESTAMP '2024-01-01') AS old_mark,
           IF(m.feed IS NULL, 'init', status) AS old_status
    FROM (VALUES ('calls', 'bronze_911_calls'), ('crime', 'bronze_crime_reports')) f(feed, topic)
    LEFT JOIN load_marks m ON m.feed = f.feed AND layer = 'bronze'
)
SELECT m.feed, topic, old_mark,
       coalesce(date_trunc('second', max(lenient_time)), old_mark) AS new_mark,
       count(delivery_id) AS rows_loaded,
       IF(rows_loaded > 0, 'complete', old_status) AS status
FROM marks m LEFT JOIN feed_deliveries d ON d.feed = m.feed AND lenient_time > old_mark
GROUP BY m.feed, topic, old_mark, old_status
