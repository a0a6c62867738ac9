WITH f AS (
    SELECT i.model, d.station, CAST(floor(d.x_manto / 100.0) AS INT) AS cell_x, CAST(floor(d.y_manto / 100.0) AS INT) AS cell_y,
           d.history_id, i.date_time
    FROM inspection_defects d JOIN inspections i ON i.history_id = d.history_id
    WHERE d.diameter > 0
), g AS (
    SELECT model, station, cell_x, cell_y, count(*) AS findings, count(DISTINCT history_id) AS inspections,
           min(date_time) AS first_found_at, max(date_time) AS last_found_at
    FROM f GROUP BY 1, 2, 3, 4
), m AS (SELECT model, count(*) AS n FROM inspections GROUP BY 1)
SELECT g.model, station, cell_x, cell_y, findings, inspections, inspections / m.n AS rate,
       rank() OVER (PARTITION BY g.model, station ORDER BY inspections DESC) AS place, first_found_at, last_found_at
FROM g JOIN m ON m.model IS NOT DISTINCT FROM g.model
