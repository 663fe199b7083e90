-- The landed crimes that fail no rule.
-- uses: clean_crime
SELECT * EXCLUDE (delivery_id) FROM clean_crime
