-- One marker per police neighborhood whose first location lies on the map.
-- uses: fact_crime, dim_location
WITH markers AS (
    SELECT neighborhood, count(*) AS crime_count, min(location_id) AS location_id
    FROM fact_crime GROUP BY neighborhood
)
SELECT m.neighborhood, crime_count, latitude, longitude,
       crime_count / max(crime_count) OVER () * 50 + 10 AS marker_size
FROM markers m JOIN dim_location USING (location_id)
WHERE latitude BETWEEN 47.0 AND 48.2 AND longitude BETWEEN -122.8 AND -121.8
