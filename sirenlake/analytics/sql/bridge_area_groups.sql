-- The names of the bridge grouped by the smallest census name that they can reach.
-- uses: bridge_pairs, silver_crime, dim_demographics
WITH RECURSIVE reachable(dst_area, other) AS (
    SELECT dst_area, dst_area FROM bridge_pairs
    UNION
    SELECT r.dst_area, onward.dst_area
    FROM reachable r
    JOIN bridge_pairs back ON back.dst_area = other
    JOIN bridge_pairs onward USING (src_area)
), named AS (
    SELECT dst_area, min(other) AS group_name FROM reachable GROUP BY dst_area
), districts AS (
    SELECT group_name, list(DISTINCT src_area) AS police, list(DISTINCT dst_area) AS census
    FROM named JOIN bridge_pairs USING (dst_area) GROUP BY group_name
), sized AS (
    SELECT group_name, len(police) AS src_count, len(census) AS dst_count,
           (SELECT count(*) FROM silver_crime WHERE list_contains(police, neighborhood))
               AS total_crimes,
           (SELECT coalesce(sum(total_population), 0)::BIGINT FROM dim_demographics
            WHERE list_contains(census, neighborhood_name)) AS total_population
    FROM districts
)
SELECT *, total_crimes / nullif(total_population, 0) * 10000 AS crime_rate_per_10k FROM sized
