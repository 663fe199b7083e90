-- One row per clean call with its calendar fields and the nearest of all areas.
-- uses: silver_calls, dim_neighborhood
SELECT event_id, call_datetime,
       year(call_datetime)::INT AS year,
       month(call_datetime)::INT AS month,
       hour(call_datetime)::INT AS hour,
       (isodow(call_datetime) - 1)::INT AS day_of_week,
       event_type, address, latitude, longitude,
       (SELECT neighborhood_name FROM dim_neighborhood
        WHERE pow(latitude - lat, 2) + pow(longitude - lon, 2) IS NOT NULL
        ORDER BY pow(latitude - lat, 2) + pow(longitude - lon, 2), neighborhood_name
        LIMIT 1) AS neighborhood_name
FROM silver_calls
