WITH f AS (
    SELECT *,
           CASE WHEN entity_type = 'abnormal_vehicle' THEN
                CASE abnormal_type
                     WHEN 'non_product_prefix' THEN 'carrier_id 非 0，但 vehicle_id 前缀不是 782026 且无项目车编号。'
                     WHEN 'empty_vehicle_id_with_carrier' THEN 'carrier_id 非 0，但 vehicle_id 为 --------------。'
                     WHEN 'blank_vehicle_id_with_carrier' THEN 'carrier_id 非 0，但 vehicle_id 为空。'
                     ELSE 'carrier_id 非 0，但当前占位不满足正常车规则。' END END AS reason,
           CASE entity_type WHEN 'project_vehicle' THEN '项目车' WHEN 'product_vehicle' THEN '产品车(量产车)'
                WHEN 'abnormal_vehicle' THEN '异常车' END AS entity_type_name
    FROM @fct_position_current_all@
)
SELECT f.position_id, f.entity_type, f.entity_type_name,
       CASE WHEN f.entity_type = 'abnormal_vehicle' THEN f.abnormal_type ELSE f.entity_type END AS vehicle_status_code,
       CASE WHEN f.entity_type = 'abnormal_vehicle' THEN f.reason ELSE f.entity_type_name END AS vehicle_status_name,
       f.abnormal_type, f.reason AS abnormal_reason, f.process_area,
       ar.description AS process_area_description, ar.sort_order AS process_area_sort_order,
       f.carrier_id, f.carrier_type, ct.type_name_cn AS carrier_type_name_cn, f.plc, f.tag, f.rb_index,
       f.full_rb_code, f.remark, f.vehicle_id, f.project_vehicle_no, f.body_type, bt.name AS tracking_type_name,
       f.color_code, cc.name AS tracking_color_name, f.platform_code, pf.name AS platform_name,
       f.black_roof_flag, f.rework_flag,
       COALESCE(f.black_roof_flag IN ('1', 'Y', 'y', 'T', 't'), false) AS is_black_roof,
       COALESCE(f.rework_flag IN ('1', 'Y', 'y', 'T', 't'), false) AS is_rework,
       f.position_created_at, f.vehicle_updated_at
FROM f
LEFT JOIN vehicle_codes bt ON bt.kind = 'body_type' AND bt.code = f.body_type
LEFT JOIN vehicle_codes cc ON cc.kind = 'color_code' AND cc.code = f.color_code
LEFT JOIN vehicle_codes pf ON pf.kind = 'platform_code' AND pf.code = f.platform_code
LEFT JOIN carrier_types ct ON ct.type_code = f.carrier_type
LEFT JOIN @_area@ ar ON ar.area_name = f.process_area
