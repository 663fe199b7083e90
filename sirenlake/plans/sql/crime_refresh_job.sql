-- The safety profile after each run of the crime job, with the stored call facts as its calls.
-- uses: refresh_runs, fact_crime, dim_location, dim_demographics, area_crimes
WITH first_seen AS (
    SELECT location_id, min(ingested_at) AS known_from
    FROM fact_crime JOIN clean_crime USING (offense_id)
    GROUP BY ALL
), measured AS (
    SELECT run, dst_area AS neighborhood_name,
           round_even(sum(latitude::DECIMAL(30, 14))::DOUBLE / count(*), 6) AS lat,
           round_even(sum(longitude::DECIMAL(30, 14))::DOUBLE / count(*), 6) AS lon
    FROM dim_location
    JOIN first_seen USING (location_id)
    JOIN refresh_runs ON known_from < cutoff
    JOIN bridge_pairs ON src_area = neighborhood
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), areas AS (
    SELECT run, cutoff, neighborhood_name, total_population,
           coalesce(m.lat, f.lat) AS lat, coalesce(m.lon, f.lon) AS lon
    FROM (SELECT *, unnest([1, 2]) AS run FROM dim_demographics)
    JOIN refresh_runs USING (run)
    LEFT JOIN measured m USING (run, neighborhood_name)
    LEFT JOIN fallback_centroids f ON f.area = neighborhood_name
), placed AS (
    SELECT neighborhood_name, 1 AS since_run FROM stored_call_facts
    UNION ALL
    SELECT a.neighborhood_name, run
    FROM stored_call_facts c
    JOIN areas a ON isfinite(latitude - lat) AND isfinite(longitude - lon)
    WHERE c.neighborhood_name IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY run, pow(latitude - lat, 2) + pow(longitude - lon, 2), a.neighborhood_name)
)
SELECT run, a.neighborhood_name,
       count(offense_id) AS total_crimes,
       count(*) FILTER (is_shooting) AS shooting_incidents,
       (SELECT count(*) FROM placed p
        WHERE p.neighborhood_name = a.neighborhood_name AND since_run <= run) AS total_911_calls,
       round_even(total_crimes / total_population * 10000, 2) AS crime_rate_per_10k,
       lat, lon
FROM areas a
LEFT JOIN area_crimes c ON c.neighborhood_name = a.neighborhood_name AND ingested_at < cutoff
GROUP BY run, a.neighborhood_name, total_population, lat, lon
