-- Each area's five most frequent kinds of call.
-- uses: fact_calls
WITH counts AS (
    SELECT neighborhood_name, event_type, count(*) AS n
    FROM fact_calls WHERE neighborhood_name IS NOT NULL GROUP BY ALL
)
SELECT neighborhood_name,
       (row_number() OVER (PARTITION BY neighborhood_name ORDER BY n DESC, event_type))::INT
           AS position,
       event_type, n AS call_count, n / sum(n) OVER (PARTITION BY neighborhood_name) AS share,
       share / (sum(n) OVER (PARTITION BY event_type) / sum(n) OVER ()) AS city_ratio
FROM counts
QUALIFY position <= 5
