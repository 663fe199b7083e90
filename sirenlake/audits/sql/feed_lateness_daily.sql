-- The lag of each feed's records per day of arrival.
-- uses: silver_calls, silver_crime
WITH records AS (
    SELECT 'calls' AS feed, ingested_at, call_datetime AS happened_at FROM silver_calls
    UNION ALL SELECT 'crime', ingested_at, report_date_time FROM silver_crime
), lags AS (
    SELECT *,
           IF(happened_at <= ingested_at,
              (epoch_us(ingested_at) - epoch_us(happened_at)) // 1000000, NULL) AS lag,
           max(happened_at) FILTER (happened_at <= ingested_at) OVER (
               PARTITION BY feed ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM records
)
SELECT feed, ingested_at::DATE AS day, count(*) AS records, count(*) - count(lag) AS early,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_seconds,
       max(lag) AS max_lag_seconds,
       count(lag) FILTER (happened_at <= mark) AS behind_mark
FROM lags
GROUP BY 1, 2
