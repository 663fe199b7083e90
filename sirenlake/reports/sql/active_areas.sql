-- The areas with at least one crime or call.
-- uses: safety_profile
SELECT * FROM safety_profile WHERE total_crimes + total_911_calls > 0
