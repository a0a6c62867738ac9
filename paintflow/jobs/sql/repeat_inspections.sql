SELECT vehicle_id, count(*) AS inspection_count
FROM @fct_vehicle_defect_enriched@ WHERE has_defect_record
GROUP BY vehicle_id HAVING count(*) > 1
