-- The 15 most frequent sub-categories of the offense dimension.
-- uses: fact_crime, dim_offense
SELECT offense_sub_category,
       (row_number() OVER (ORDER BY count(*) DESC, offense_sub_category))::INT AS position,
       count(*) AS crime_count
FROM fact_crime JOIN dim_offense USING (offense_dim_id)
GROUP BY offense_sub_category
QUALIFY position <= 15
