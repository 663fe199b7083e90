-- The clean calls inside the map box.
-- uses: silver_calls
SELECT * FROM silver_calls
WHERE latitude BETWEEN 47.0 AND 48.2 AND longitude BETWEEN -122.8 AND -121.8
