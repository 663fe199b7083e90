-- Each call with the earliest call that it can reach through chains of links.
-- uses: mapped_calls
WITH RECURSIVE links AS (
    SELECT a.event_id, b.event_id AS other
    FROM mapped_calls a
    JOIN mapped_calls b
        ON a.event_type = b.event_type
       AND abs(epoch_us(a.call_datetime) - epoch_us(b.call_datetime)) <= 600 * 1000000
       AND pow(a.latitude - b.latitude, 2) + pow(a.longitude - b.longitude, 2) <= 1e-6
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.event_id, l.other FROM reachable r JOIN links l ON l.event_id = r.other
)
SELECT r.event_id, first(other ORDER BY call_datetime, other) AS cluster_id,
       count(*) AS cluster_size
FROM reachable r JOIN mapped_calls c ON c.event_id = other
GROUP BY r.event_id
HAVING count(*) >= 2
