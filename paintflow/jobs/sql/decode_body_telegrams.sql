SELECT seq, received_at, body_tag,
       substr(value, 1, 14) AS vehicle_id, substr(value, 15, 5) AS body_type, substr(value, 20, 4) AS color_code,
       substr(value, 24, 3) AS platform_code, substr(value, 27, 1) AS black_roof_flag,
       substr(value, 28, 1) AS rework_flag, substr(value, 29, 1) AS reserved_1, substr(value, 30, 1) AS reserved_2,
       value AS raw_data
FROM @route_messages@
WHERE kind = 'body' AND NOT value_is_number AND length(value) = 30
