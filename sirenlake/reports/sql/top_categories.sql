-- The 15 most frequent offense categories.
-- uses: silver_crime
SELECT offense_category,
       (row_number() OVER (ORDER BY count(*) DESC, offense_category))::INT AS position,
       count(*) AS crime_count
FROM silver_crime
GROUP BY offense_category
QUALIFY position <= 15
