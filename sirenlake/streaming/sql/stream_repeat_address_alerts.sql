-- Each address's first busy moment, then again and again the first one a day or more later.
-- uses: addressed_calls
WITH RECURSIVE busy AS (
    SELECT DISTINCT address, call_datetime, count(*) OVER last_day AS calls_in_24h
    FROM addressed_calls
    WINDOW last_day AS (PARTITION BY address ORDER BY epoch_us(call_datetime)
                        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
    QUALIFY calls_in_24h >= 3
), alerts AS (
    SELECT address, min(call_datetime) AS alert_at, 1 AS alert_number FROM busy GROUP BY address
    UNION ALL
    SELECT address, min(call_datetime), alert_number + 1
    FROM alerts JOIN busy USING (address)
    WHERE call_datetime >= alert_at + INTERVAL 24 HOUR
    GROUP BY address, alert_number
)
SELECT a.*, calls_in_24h
FROM alerts a JOIN busy b ON b.address = a.address AND call_datetime = alert_at
