-- Crimes per police neighborhood and nearest census area.
-- uses: silver_crime, dim_neighborhood, bridge_pairs
WITH placed AS (
    SELECT neighborhood,
           (SELECT neighborhood_name FROM dim_neighborhood
            WHERE pow(latitude - lat, 2) + pow(longitude - lon, 2) IS NOT NULL
            ORDER BY pow(latitude - lat, 2) + pow(longitude - lon, 2), neighborhood_name
            LIMIT 1) AS nearest_area
    FROM silver_crime
)
SELECT neighborhood, nearest_area, count(*) AS crime_count,
       count(*) / sum(count(*)) OVER (PARTITION BY neighborhood) AS share,
       count(src_area) > 0 AS in_bridge
FROM placed LEFT JOIN bridge_pairs ON src_area = neighborhood AND dst_area = nearest_area
WHERE nearest_area IS NOT NULL
GROUP BY neighborhood, nearest_area
