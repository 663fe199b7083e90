-- The latest call near each crime in the hour before its report.
-- uses: mapped_crimes, silver_calls
SELECT offense_id, event_id, event_type,
       (epoch_us(report_date_time) - epoch_us(call_datetime)) // 1000000 AS lead_seconds
FROM mapped_crimes o
LEFT JOIN silver_calls c
    ON call_datetime BETWEEN report_date_time - INTERVAL 60 MINUTE AND report_date_time
   AND pow(o.latitude - c.latitude, 2) + pow(o.longitude - c.longitude, 2) <= 1e-6
QUALIFY row_number() OVER (PARTITION BY offense_id ORDER BY call_datetime DESC, event_id) = 1
