SELECT e.history_id, e.vehicle_id, e.detect_time, e.defect_model, e.defect_type_name, e.defect_black_roof,
       e.defect_color_code, e.tunnel, e.cycle, e.station_1_defect_count, e.station_2_defect_count,
       e.station_3_defect_count, e.station_4_defect_count, e.station_5_defect_count, e.total_defect_count,
       e.has_defect_record, e.body_type, bt.name AS tracking_type_name, e.color_code AS tracking_color_code,
       cc.name AS tracking_color_name, e.platform_code, pf.name AS platform_name, e.black_roof_flag, e.rework_flag,
       e.project_vehicle_no, e.first_seen_at AS carbody_first_seen_at, e.last_seen_at AS carbody_last_seen_at,
       e.first_rw_station AS carbody_first_rw_station, e.last_rw_station AS carbody_last_rw_station,
       e.station_pass_count AS carbody_station_pass_count,
       e.retention_checkpoint_station AS carbody_retention_checkpoint_station,
       e.retention_checkpoint_pass_at AS carbody_retention_checkpoint_pass_at,
       p.process_area, p.plc, p.full_rb_code, p.carrier_id, p.carrier_type, ct.type_name_cn AS carrier_type_name_cn,
       p.position_created_at, p.vehicle_updated_at
FROM @fct_vehicle_defect_enriched@ e
LEFT JOIN @fct_vehicle_position_current@ p ON p.vehicle_id = e.vehicle_id
LEFT JOIN vehicle_codes bt ON bt.kind = 'body_type' AND bt.code = e.body_type
LEFT JOIN vehicle_codes cc ON cc.kind = 'color_code' AND cc.code = e.color_code
LEFT JOIN vehicle_codes pf ON pf.kind = 'platform_code' AND pf.code = e.platform_code
LEFT JOIN carrier_types ct ON ct.type_code = p.carrier_type
