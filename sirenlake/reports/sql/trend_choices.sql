-- The sorted neighborhoods and categories, of which the first three and two are preselected.
-- uses: silver_crime
WITH choices AS (
    SELECT 'neighborhood' AS field, neighborhood AS choice, 3 AS preselected FROM silver_crime
    UNION SELECT 'offense_category', offense_category, 2 FROM silver_crime
)
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY choice))::INT AS position, choice,
       position <= preselected AS is_default
FROM choices
