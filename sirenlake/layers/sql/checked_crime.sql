-- Every usable crime delivery once, cleaned, with the first rule it fails.
-- uses: usable_crime, feed_times, feed_coordinates
WITH bare AS (
    SELECT DISTINCT offense_id, delivery_id, ingested_at, report_date_time, offense_date,
           latitude, longitude,
           regexp_replace(
               '' || ifnull(COLUMNS(* EXCLUDE (offense_id, delivery_id, ingested_at,
                   report_date_time, offense_date, latitude, longitude)), ''),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "\0"
    FROM usable_crime
), cleaned AS (
    SELECT offense_id, report_number,
           reported.strict_time AS report_date_time,
           committed.strict_time AS offense_date,
           upper(offense_category) AS offense_category,
           upper(offense_sub_category) AS offense_sub_category,
           nibrs_offense_code, nibrs_offense_code_description,
           upper(nibrs_crime_against_category) AS nibrs_crime_against_category,
           upper(nibrs_group_a_b) AS nibrs_group,
           regexp_matches(shooting_type_group, 'shooting|shots?[\s\v\x85\pZ]+fired', 'i')
               AS is_shooting,
           upper(block_address) AS block_address,
           IF(abs(y.degrees) <= 90, y.degrees, NULL) AS latitude,
           IF(abs(x.degrees) <= 180, x.degrees, NULL) AS longitude,
           upper(precinct) AS precinct, upper(sector) AS sector, upper(beat) AS beat,
           neighborhood, upper(census_block_2020) AS census_block_2020, reporting_area,
           ingested_at, delivery_id,
           'REDACTED' IN (upper(y.bare), upper(x.bare)) AS position_withheld
    FROM bare b
    JOIN feed_times reported ON reported.text = b.report_date_time
    LEFT JOIN feed_times committed ON committed.text = b.offense_date
    LEFT JOIN feed_coordinates y ON y.text = b.latitude
    LEFT JOIN feed_coordinates x ON x.text = b.longitude
)
SELECT * EXCLUDE (position_withheld),
       row_number() OVER (PARTITION BY offense_id ORDER BY ingested_at, delivery_id) = 1 AS landed,
       CASE
           WHEN report_date_time IS NULL THEN 'bad_time'
           WHEN report_date_time > TIMESTAMP '2026-01-02' THEN 'future'
       END AS time_reason,
       CASE
           WHEN offense_category IN ('', '-', 'UNKNOWN', 'NOT_A_CRIME', 'REDACTED', 'OOJ')
               OR offense_category[:2] = '99' THEN 'category'
           WHEN neighborhood IN ('', '-', 'UNKNOWN', 'UNKNOW', 'REDACTED', 'OOJ')
               OR neighborhood[:2] = '99' THEN 'neighborhood'
           WHEN nibrs_crime_against_category = 'NOT_A_CRIME' THEN 'not_a_crime'
           WHEN beat = 'OOJ' OR precinct = 'OOJ' THEN 'jurisdiction'
           WHEN nibrs_offense_code = '999'
               OR offense_sub_category IN ('999', 'UNKNOW', 'UNKNOWN') THEN 'code'
           WHEN sector[:2] = '99' THEN 'sector'
           WHEN block_address IN ('-', 'REDACTED') OR census_block_2020 = 'REDACTED'
               OR upper(reporting_area) = 'REDACTED' THEN 'redacted_place'
           WHEN position_withheld THEN 'redacted_coordinate'
       END AS content_reason,
       coalesce(time_reason, content_reason) AS reason
FROM cleaned
