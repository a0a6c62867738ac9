SELECT a.position_id, a.vehicle_id, a.project_vehicle_no, a.abnormal_type, a.abnormal_reason, a.process_area,
       ar.description AS process_area_description, ar.sort_order AS process_area_sort_order,
       a.carrier_id, a.carrier_type, ct.type_name_cn AS carrier_type_name_cn, a.plc, a.rb_index, a.full_rb_code,
       a.remark, a.body_type, bt.name AS tracking_type_name, a.color_code, cc.name AS tracking_color_name,
       a.platform_code, pf.name AS platform_name, a.black_roof_flag, a.rework_flag,
       a.position_created_at, a.vehicle_updated_at
FROM @fct_abnormal_vehicle_current@ a
LEFT JOIN vehicle_codes bt ON bt.kind = 'body_type' AND bt.code = a.body_type
LEFT JOIN vehicle_codes cc ON cc.kind = 'color_code' AND cc.code = a.color_code
LEFT JOIN vehicle_codes pf ON pf.kind = 'platform_code' AND pf.code = a.platform_code
LEFT JOIN carrier_types ct ON ct.type_code = a.carrier_type
LEFT JOIN @_area@ ar ON ar.area_name = a.process_area
