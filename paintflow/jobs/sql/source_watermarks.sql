SELECT 'ods.rb_position_data.max_vehicle_updated_at' AS source_name,
       COALESCE(strftime(max(vehicle_updated_at) AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S.%f'), '') AS watermark_value,
       @_as_of@ AS updated_at
FROM rb_positions
UNION ALL
SELECT 'ods.history_station_defect_summary.max_date_time',
       COALESCE(strftime(max(date_time), '%Y-%m-%d %H:%M:%S.%f'), ''), @_as_of@
FROM inspections
UNION ALL
SELECT 'ods.history_station_defect_summary.max_history_id', COALESCE(CAST(max(history_id) AS VARCHAR), ''), @_as_of@
FROM inspections
