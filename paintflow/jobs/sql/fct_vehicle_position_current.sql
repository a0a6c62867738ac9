SELECT vehicle_id, position_id, plc, tag, rb_index, full_rb_code, remark, process_area, carrier_id, carrier_type,
       project_vehicle_no, body_type, color_code, platform_code, black_roof_flag, rework_flag, raw_data,
       position_created_at, vehicle_updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_id
        ORDER BY vehicle_updated_at DESC NULLS LAST, position_created_at DESC NULLS FIRST, position_id DESC) AS rn
    FROM @fct_position_current_all@
    WHERE entity_type IN ('product_vehicle', 'project_vehicle')
) WHERE rn = 1
