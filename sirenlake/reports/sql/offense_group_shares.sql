-- Crimes per reporting group of the offense dimension.
-- uses: fact_crime, dim_offense
SELECT nibrs_group, count(*) AS crime_count, count(*) / sum(count(*)) OVER () AS share
FROM fact_crime JOIN dim_offense USING (offense_dim_id)
GROUP BY nibrs_group
