-- The hour-by-weekday counts after each run of the call job.
-- uses: refresh_runs, silver_calls, fact_calls
SELECT run, hour, (dayofweek(f.call_datetime) + 1)::INT AS day_of_week,
       count(*) AS call_count, count(neighborhood_name) AS calls_with_area
FROM fact_calls f JOIN silver_calls USING (event_id) JOIN refresh_runs ON ingested_at < cutoff
GROUP BY 1, 2, 3
