-- The landed crimes that fail a rule.
-- uses: checked_crime
SELECT offense_id, delivery_id, ingested_at, reason
FROM checked_crime
WHERE landed AND reason IS NOT NULL
