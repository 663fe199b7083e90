-- The clean crimes inside the map box.
-- uses: silver_crime
SELECT * FROM silver_crime
WHERE latitude BETWEEN 47.0 AND 48.2 AND longitude BETWEEN -122.8 AND -121.8
