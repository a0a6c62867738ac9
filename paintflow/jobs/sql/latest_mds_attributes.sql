SELECT vehicle_id, body_type, platform_code, color_code, black_roof_flag, reserved_1, rework_flag, reserved_2
FROM @rebuild_carbody_registry@
WHERE body_type IS NOT NULL
