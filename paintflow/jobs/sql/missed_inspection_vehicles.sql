SELECT vehicle_id, tracking_type_name, carbody_first_rw_station, carbody_last_rw_station, carbody_station_pass_count
FROM @dim_vehicle_profile@
WHERE NOT has_defect_record AND current_position_id IS NULL
