SELECT r.vehicle_id, r.body_type, r.platform_code, r.color_code, r.black_roof_flag, r.rework_flag,
       r.reserved_1, r.reserved_2, r.first_seen_at, r.last_seen_at, r.first_rw_station, r.last_rw_station,
       r.first_body_type, r.last_body_type, r.station_pass_count, r.retention_checkpoint_station,
       r.retention_checkpoint_pass_at, r.project_vehicle_no,
       s.history_id, s.model AS defect_model, s.type_name AS defect_type_name, s.black_roof AS defect_black_roof,
       s.color_code AS defect_color_code, s.date_time AS detect_time, s.tunnel, s.cycle,
       s.station_1_defect_count, s.station_2_defect_count, s.station_3_defect_count, s.station_4_defect_count,
       s.station_5_defect_count, s.total_defect_count,
       s.history_id IS NOT NULL AS has_defect_record
FROM @rebuild_carbody_registry@ r
LEFT JOIN @attach_model_attributes@ s ON s.serial_number = r.vehicle_id AND s.serial_number <> ''
