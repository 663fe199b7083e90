-- The calls near each shooting in the hour before its report.
-- uses: mapped_crimes, silver_calls
SELECT offense_id, report_date_time, count(event_id) AS matched_calls,
       first(event_id ORDER BY call_datetime, event_id) AS first_event_id,
       min(call_datetime) AS first_call_at
FROM mapped_crimes s
LEFT JOIN silver_calls c
    ON call_datetime BETWEEN report_date_time - INTERVAL 60 MINUTE AND report_date_time
   AND pow(s.latitude - c.latitude, 2) + pow(s.longitude - c.longitude, 2) <= 4e-6
WHERE is_shooting
GROUP BY ALL
