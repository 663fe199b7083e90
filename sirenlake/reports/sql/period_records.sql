-- The 100 newest crimes and the 100 newest calls of all time.
-- uses: fact_crime, fact_calls
WITH records AS (
    SELECT 'crime' AS feed, offense_id AS record_key, report_date_time AS time,
           offense_category AS kind, neighborhood AS area, is_shooting, NULL AS address
    FROM fact_crime
    UNION ALL
    SELECT 'calls', event_id, call_datetime, event_type, neighborhood_name, NULL, address
    FROM fact_calls
)
SELECT feed,
       (row_number() OVER (PARTITION BY feed ORDER BY time DESC, record_key DESC))::INT AS position,
       record_key, time, kind, area, is_shooting, address
FROM records
QUALIFY position <= 100
