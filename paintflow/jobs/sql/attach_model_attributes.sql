SELECT s.history_id, s.model, s.serial_number, s.date_time, s.color_code, s.tunnel, s.cycle,
       m.type_name, m.black_roof,
       s.station_1_defect_count, s.station_2_defect_count, s.station_3_defect_count,
       s.station_4_defect_count, s.station_5_defect_count, s.total_defect_count
FROM @summarize_defects@ s
LEFT JOIN model_attributes m ON m.model = s.model
