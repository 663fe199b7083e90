-- Runs of calls at one address without a pause of more than an hour.
-- uses: addressed_calls
WITH starts AS (
    SELECT address, call_datetime AS started_at
    FROM addressed_calls
    QUALIFY coalesce(
        call_datetime - INTERVAL 60 MINUTE
            > lag(call_datetime) OVER (PARTITION BY address ORDER BY call_datetime), true)
)
SELECT c.address, started_at, max(call_datetime) AS ended_at, count(*) AS call_count,
       count(DISTINCT event_type) AS type_count
FROM addressed_calls c ASOF JOIN starts s ON s.address = c.address AND call_datetime >= started_at
GROUP BY ALL
HAVING count(*) >= 2
