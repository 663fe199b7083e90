-- Each location as its first crime describes it.
-- uses: clean_crime, fact_crime
SELECT location_id, precinct, sector, beat, c.neighborhood, reporting_area, latitude, longitude
FROM clean_crime c JOIN fact_crime USING (offense_id)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ingested_at, delivery_id) = 1
