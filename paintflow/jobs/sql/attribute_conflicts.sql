SELECT vehicle_id, count(DISTINCT body_type) AS body_types, count(DISTINCT color_code) AS color_codes
FROM @fct_vehicle_defect_enriched@ WHERE has_defect_record
GROUP BY vehicle_id
HAVING count(DISTINCT body_type) > 1 OR count(DISTINCT color_code) > 1
