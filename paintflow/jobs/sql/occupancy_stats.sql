SELECT plc, grouping(plc) = 1 AS is_total, count(*) AS total_positions,
       count(*) FILTER (WHERE vehicle_id IS NOT NULL) AS occupied,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS empty
FROM rb_positions
GROUP BY ROLLUP (plc)
