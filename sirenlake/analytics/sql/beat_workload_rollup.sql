-- Workload per shift at each level of the patrol hierarchy.
-- uses: silver_crime
WITH crimes AS (
    SELECT *, ['night', 'day', 'evening'][hour(report_date_time) // 8 + 1] AS shift,
           unnest([0, 1, 2, 3]) AS depth
    FROM silver_crime
), units AS (
    SELECT [precinct, sector, beat][:depth] AS path, shift, count(*) AS crime_count,
           count(*) FILTER (is_shooting) AS shooting_count,
           count(DISTINCT nullif(report_number, '')) AS report_count
    FROM crimes GROUP BY ALL
)
SELECT ['city', 'precinct', 'sector', 'beat'][len(u.path) + 1] AS level,
       coalesce(u.path[1], 'ALL') AS precinct, coalesce(u.path[2], 'ALL') AS sector,
       coalesce(u.path[3], 'ALL') AS beat, u.shift, u.crime_count, u.shooting_count, u.report_count,
       u.crime_count / parent.crime_count AS share_of_parent
FROM units u JOIN units parent ON parent.shift = u.shift AND parent.path = array_pop_back(u.path)
