-- Each call spread over its own cell and the eight around it.
-- uses: mapped_calls
WITH by_row AS (SELECT *, unnest([-1, 0, 1]) AS down FROM mapped_calls),
     spread AS (SELECT *, unnest([-1, 0, 1]) AS across FROM by_row)
SELECT floor(latitude * 500)::INT + down AS cell_row,
       floor(longitude * 500)::INT + across AS cell_col,
       count(*) FILTER (down = 0 AND across = 0) AS call_count,
       sum((2 - abs(down)) * (2 - abs(across))) / 16 AS density
FROM spread
GROUP BY ALL
