-- The addresses behind at least one in 200 calls.
-- uses: addressed_calls
SELECT address, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM addressed_calls
GROUP BY address
QUALIFY estimated_calls * 200 >= total_calls
