-- Each offense type as its first crime describes it.
-- uses: clean_crime, fact_crime
SELECT offense_dim_id, nibrs_offense_code AS offense_code, c.offense_category,
       offense_sub_category, nibrs_crime_against_category AS crime_against, nibrs_group,
       nibrs_offense_code_description AS offense_description
FROM clean_crime c JOIN fact_crime USING (offense_id)
QUALIFY row_number() OVER (PARTITION BY offense_dim_id ORDER BY ingested_at, delivery_id) = 1
