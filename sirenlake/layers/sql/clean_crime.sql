-- The landed crimes that fail no rule, still with their delivery id.
-- uses: checked_crime
SELECT * EXCLUDE (landed, time_reason, content_reason, reason)
FROM checked_crime
WHERE landed AND reason IS NULL
