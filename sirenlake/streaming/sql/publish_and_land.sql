-- Of the rows past each feed's mark, the first of every key in the order of publication.
-- uses: feed_deliveries, source_extract_publish
WITH firsts AS (
    SELECT feed, topic, delivery_id, record_key, time_text, latitude, longitude
    FROM feed_deliveries JOIN source_extract_publish USING (feed)
    WHERE lenient_time > old_mark AND NOT lacks_field
    QUALIFY row_number() OVER (
        PARTITION BY feed, record_key ORDER BY lenient_time, received_at, delivery_id) = 1
), details AS (
    SELECT 'calls' AS feed, delivery_id, type, address FROM dispatch_calls
    UNION BY NAME
    SELECT 'crime' AS feed, delivery_id, report_number, offense_date, offense_category,
           offense_sub_category, nibrs_offense_code, nibrs_offense_code_description,
           nibrs_crime_against_category, nibrs_group_a_b, shooting_type_group, block_address,
           precinct, sector, beat, neighborhood, reporting_area, census_block_2020
    FROM crime_reports
)
SELECT * EXCLUDE (feed, delivery_id) FROM firsts JOIN details USING (feed, delivery_id)
