-- The 100 newest calls of each month.
-- uses: fact_calls
SELECT year, month, (row_number() OVER newest_first)::INT AS position,
       event_id, call_datetime, event_type, address, neighborhood_name
FROM fact_calls
WINDOW newest_first AS (PARTITION BY year, month ORDER BY call_datetime DESC, event_id DESC)
QUALIFY position <= 100
