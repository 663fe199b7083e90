-- The first record of each area and year that has a name and residents.
-- uses: checked_census
SELECT name AS neighborhood_name, acs_year, row_id, residents AS total_population,
       neighborhood_type, median_age, male, female, white_alone, black_alone, hispanic,
       per_capita_income, families_in_poverty, families_assessed, total_housing_units
FROM checked_census
WHERE outcome IN ('passed', 'unmappable')
