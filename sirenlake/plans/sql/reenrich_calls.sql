-- The stored call facts after those without an area were given the nearest one.
-- uses: dim_neighborhood
WITH offered AS (
    SELECT *,
           (SELECT a.neighborhood_name FROM dim_neighborhood a
            WHERE isfinite(latitude - lat) AND isfinite(longitude - lon)
            ORDER BY pow(latitude - lat, 2) + pow(longitude - lon, 2), a.neighborhood_name
            LIMIT 1) AS nearest
    FROM stored_call_facts
)
SELECT event_id, latitude, longitude, coalesce(o.neighborhood_name, nearest) AS neighborhood_name,
       o.neighborhood_name IS NULL AND nearest IS NOT NULL AS repaired
FROM offered o
