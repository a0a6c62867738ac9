SELECT history_id, trim(serial_number, ' ') AS vehicle_id, model, type_name, black_roof, date_time AS detect_time,
       color_code, tunnel, cycle, station_1_defect_count, station_2_defect_count, station_3_defect_count,
       station_4_defect_count, station_5_defect_count, total_defect_count
FROM @attach_model_attributes@
WHERE serial_number IS NOT NULL AND trim(serial_number, ' ') <> ''
