SELECT p.current_process_area, count(DISTINCT p.vehicle_id) AS vehicle_count
FROM @dim_vehicle_profile@ p
LEFT JOIN @mart_vehicle_quality_360@ q ON q.vehicle_id = p.vehicle_id
GROUP BY 1
