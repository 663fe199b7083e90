-- The last passing delivery of each offense.
-- uses: checked_crime
SELECT offense_id, delivery_id, report_date_time, offense_category, neighborhood, is_shooting,
       latitude, longitude,
       min(ingested_at) OVER offense AS created_at, ingested_at AS updated_at,
       count(*) OVER offense AS deliveries
FROM checked_crime
WHERE reason IS NULL
WINDOW offense AS (PARTITION BY offense_id)
QUALIFY row_number() OVER (PARTITION BY offense_id ORDER BY ingested_at DESC, delivery_id DESC) = 1
