SELECT vehicle_id, model AS defect_model, type_name AS defect_type_name, black_roof AS black_roof_raw_defect,
       color_code AS defect_color_code, date_time AS defect_last_seen_at, history_id
FROM (
    SELECT *, trim(serial_number, ' ') AS vehicle_id,
           row_number() OVER (PARTITION BY trim(serial_number, ' ') ORDER BY date_time DESC NULLS LAST, history_id DESC) AS rn
    FROM @attach_model_attributes@
    WHERE serial_number IS NOT NULL AND trim(serial_number, ' ') <> ''
) WHERE rn = 1
