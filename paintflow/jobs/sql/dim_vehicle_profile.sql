WITH t AS (SELECT * FROM @fct_vehicle_position_current@),
d AS (SELECT * FROM @latest_defect_per_vehicle@),
c AS (SELECT * FROM @rebuild_carbody_registry@),
u AS (SELECT vehicle_id FROM t UNION SELECT vehicle_id FROM d UNION SELECT vehicle_id FROM c),
j AS (
    SELECT u.vehicle_id,
           COALESCE(t.body_type, c.body_type) AS body_type,
           d.defect_model, d.defect_type_name,
           COALESCE(t.platform_code, c.platform_code) AS platform_code,
           COALESCE(t.color_code, d.defect_color_code, c.color_code) AS color_code,
           COALESCE(t.black_roof_flag IN ('1', 'Y', 'y', 'T', 't'), false)
             OR COALESCE(contains(d.black_roof_raw_defect, '黑'), false)
             OR COALESCE(c.black_roof_flag IN ('1', 'Y', 'y', 'T', 't'), false) AS is_black_roof,
           COALESCE(c.rework_flag = '1', false) AS is_rework,
           d.vehicle_id IS NOT NULL AS has_defect_record,
           t.black_roof_flag AS black_roof_raw_tracking,
           d.black_roof_raw_defect,
           t.vehicle_updated_at AS tracking_last_seen_at,
           d.defect_last_seen_at,
           c.first_seen_at AS carbody_first_seen_at, c.last_seen_at AS carbody_last_seen_at,
           c.first_rw_station AS carbody_first_rw_station, c.last_rw_station AS carbody_last_rw_station,
           c.station_pass_count AS carbody_station_pass_count,
           c.reserved_1 AS carbody_reserved_1, c.reserved_2 AS carbody_reserved_2,
           c.retention_checkpoint_station, c.retention_checkpoint_pass_at, c.project_vehicle_no,
           t.position_id AS current_position_id, t.carrier_id AS current_carrier_id,
           t.carrier_type AS current_carrier_type, t.process_area AS current_process_area,
           t.full_rb_code AS current_full_rb_code, t.vehicle_updated_at AS current_position_updated_at,
           @_as_of@ AS etl_loaded_at
    FROM u
    LEFT JOIN t ON t.vehicle_id = u.vehicle_id
    LEFT JOIN d ON d.vehicle_id = u.vehicle_id
    LEFT JOIN c ON c.vehicle_id = u.vehicle_id
    WHERE u.vehicle_id IS NOT NULL
)
SELECT j.vehicle_id, j.body_type, bt.name AS tracking_type_name, j.defect_model, j.defect_type_name,
       j.platform_code, pf.name AS platform_name, j.color_code, cc.name AS color_name,
       j.is_black_roof, j.is_rework, j.has_defect_record, j.black_roof_raw_tracking, j.black_roof_raw_defect,
       j.tracking_last_seen_at, j.defect_last_seen_at, j.carbody_first_seen_at, j.carbody_last_seen_at,
       j.carbody_first_rw_station, j.carbody_last_rw_station, j.carbody_station_pass_count,
       j.carbody_reserved_1, j.carbody_reserved_2, j.retention_checkpoint_station, j.retention_checkpoint_pass_at,
       j.project_vehicle_no, j.current_position_id, j.current_carrier_id, j.current_carrier_type,
       j.current_process_area, j.current_full_rb_code, j.current_position_updated_at, j.etl_loaded_at
FROM j
LEFT JOIN vehicle_codes bt ON bt.kind = 'body_type' AND bt.code = j.body_type
LEFT JOIN vehicle_codes pf ON pf.kind = 'platform_code' AND pf.code = j.platform_code
LEFT JOIN vehicle_codes cc ON cc.kind = 'color_code' AND cc.code = j.color_code
