SELECT *,
       CASE abnormal_type
            WHEN 'non_product_prefix' THEN 'carrier_id 非 0，但 vehicle_id 前缀不是 782026 且无项目车编号。'
            WHEN 'empty_vehicle_id_with_carrier' THEN 'carrier_id 非 0，但 vehicle_id 为 --------------。'
            WHEN 'blank_vehicle_id_with_carrier' THEN 'carrier_id 非 0，但 vehicle_id 为空。'
            ELSE 'carrier_id 非 0，但当前占位不满足正常车规则。' END AS abnormal_reason
FROM @fct_position_current_all@
WHERE entity_type = 'abnormal_vehicle'
