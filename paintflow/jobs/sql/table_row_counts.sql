SELECT 'tag_messages' AS table_name, count(*) AS row_count FROM tag_messages
UNION ALL SELECT 'device_files', count(*) FROM device_files
UNION ALL SELECT 'rb_positions', count(*) FROM rb_positions
UNION ALL SELECT 'station_passes', count(*) FROM station_passes
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'inspection_defects', count(*) FROM inspection_defects
UNION ALL SELECT 'project_orders', count(*) FROM project_orders
UNION ALL SELECT 'model_attributes', count(*) FROM model_attributes
UNION ALL SELECT 'process_areas', count(*) FROM process_areas
UNION ALL SELECT 'carrier_types', count(*) FROM carrier_types
UNION ALL SELECT 'vehicle_codes', count(*) FROM vehicle_codes
