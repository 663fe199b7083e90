-- The first usable delivery of each offense.
-- uses: usable_crime
SELECT offense_id, * EXCLUDE (offense_id),
       max(ingested_at) OVER (PARTITION BY offense_id) AS last_seen_at
FROM usable_crime
QUALIFY row_number() OVER (PARTITION BY offense_id ORDER BY ingested_at, delivery_id) = 1
