-- The mappable census records as numbers and percentages.
-- uses: checked_census
WITH numbers AS (
    SELECT name, acs_year, residents,
           try_cast(regexp_extract(
               regexp_replace(
                   COLUMNS('age$|male|alone|hispanic|income|families|units'), '[,+]', '', 'g'),
               '^[\s\v\x85\pZ]*(-?(\d+\.?\d*|\.\d+)([eE]-?\d+)?)[\s\v\x85\pZ]*$', 1
           ) AS DOUBLE) AS "\0"
    FROM checked_census
    WHERE outcome = 'passed'
), shares AS (
    SELECT *,
           list_transform(
               [male / residents, female / residents, white_alone / residents,
                black_alone / residents, hispanic / residents,
                IF(families_assessed > 0, families_in_poverty / families_assessed, NULL)],
               lambda share: IF(round_even(share * 100, 2) BETWEEN 0 AND 100,
                                round_even(share * 100, 2), NULL)) AS pct
    FROM numbers
)
SELECT name AS neighborhood_name, acs_year, residents AS total_population,
       IF(median_age > 0, median_age, NULL) AS median_age,
       pct[1] AS male_pct, pct[2] AS female_pct, pct[3] AS white_pct, pct[4] AS black_pct,
       pct[5] AS hispanic_pct, per_capita_income AS median_household_income,
       pct[6] AS poverty_pct, total_housing_units
FROM shares
