-- The shootings of other reports near each shooting in the two weeks before.
-- uses: mapped_crimes
WITH shootings AS (SELECT * FROM mapped_crimes WHERE is_shooting)
SELECT s.offense_id, s.neighborhood, s.report_date_time, count(e.offense_id) AS earlier_nearby,
       (epoch_us(s.report_date_time) - epoch_us(max(e.report_date_time))) // 1000000
           AS seconds_since_last
FROM shootings s
LEFT JOIN shootings e
    ON e.report_date_time < s.report_date_time
   AND e.report_date_time >= s.report_date_time - INTERVAL 14 DAY
   AND pow(s.latitude - e.latitude, 2) + pow(s.longitude - e.longitude, 2) <= 16e-6
   AND (s.report_number = '' OR s.report_number <> e.report_number)
GROUP BY 1, 2, 3
