-- The number of rows in each gold table.
-- uses: cold_start_build
SELECT table_name, row_count FROM cold_start_build WHERE layer = 'gold'
