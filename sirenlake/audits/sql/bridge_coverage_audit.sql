-- The names that the bridge and the data do not share.
-- uses: silver_crime, bridge_pairs, dim_demographics
SELECT 'unmapped_neighborhood' AS issue, neighborhood AS area_name, count(*) AS crime_count
FROM silver_crime
WHERE neighborhood NOT IN (SELECT src_area FROM bridge_pairs)
GROUP BY neighborhood
UNION ALL
SELECT DISTINCT 'unused_source', src_area, 0
FROM bridge_pairs
WHERE src_area NOT IN (SELECT neighborhood FROM silver_crime)
UNION ALL
SELECT 'unknown_target', dst_area, count(offense_id)
FROM bridge_pairs LEFT JOIN silver_crime ON neighborhood = src_area
WHERE dst_area NOT IN (SELECT neighborhood_name FROM dim_demographics)
GROUP BY dst_area
UNION ALL
SELECT 'unreached_area', neighborhood_name, 0
FROM dim_demographics
WHERE neighborhood_name NOT IN (SELECT dst_area FROM bridge_pairs)
