SELECT position_id, vehicle_id, abnormal_type, abnormal_reason, plc, full_rb_code, carrier_id,
       position_created_at, vehicle_updated_at
FROM @fct_abnormal_vehicle_current@
ORDER BY vehicle_updated_at DESC NULLS LAST, position_created_at DESC NULLS FIRST, position_id DESC
LIMIT 20
