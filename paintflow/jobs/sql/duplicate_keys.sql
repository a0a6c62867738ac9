SELECT 'station_passes.id' AS check_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM station_passes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'project_orders.composite_pin_no', composite_pin_no, count(*)
FROM project_orders WHERE composite_pin_no IS NOT NULL AND composite_pin_no <> '' GROUP BY composite_pin_no HAVING count(*) > 1
UNION ALL
SELECT 'rb_positions.vehicle_id', trim(vehicle_id, ' '), count(*)
FROM rb_positions WHERE vehicle_id IS NOT NULL AND trim(vehicle_id, ' ') <> '' GROUP BY trim(vehicle_id, ' ') HAVING count(*) > 1
UNION ALL
SELECT 'inspections.history_id', CAST(history_id AS VARCHAR), count(*)
FROM inspections WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
