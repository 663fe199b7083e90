-- The hot cells grouped by the first cell that they can reach through touching hot cells.
-- uses: crime_hotspot_cells, mapped_crimes
WITH RECURSIVE hot AS (
    SELECT [cell_row, cell_col] AS cell, z_score FROM crime_hotspot_cells WHERE is_hot
), reachable(cell, other) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT r.cell, h.cell
    FROM reachable r JOIN hot h ON abs(h.cell[1] - other[1]) <= 1 AND abs(h.cell[2] - other[2]) <= 1
), anchors AS (
    SELECT cell, min(other) AS anchor FROM reachable GROUP BY cell
)
SELECT anchor[1] AS anchor_row, anchor[2] AS anchor_col, count(DISTINCT cell) AS cell_count,
       count(*) AS crime_count, count(*) FILTER (is_shooting) AS shooting_count,
       avg(latitude) AS latitude, avg(longitude) AS longitude, max(z_score) AS peak_z
FROM anchors
JOIN hot USING (cell)
JOIN mapped_crimes ON cell = [floor(latitude * 500)::INT, floor(longitude * 500)::INT]
GROUP BY anchor
