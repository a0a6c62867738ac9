SELECT p.vehicle_id, p.project_vehicle_no, o.project_stage, o.block_no, o.code_6bit, p.current_process_area,
       p.carbody_last_rw_station, p.carbody_last_seen_at
FROM @dim_vehicle_profile@ p
LEFT JOIN project_orders o ON o.project_vehicle_no = p.project_vehicle_no
WHERE p.project_vehicle_no IS NOT NULL
