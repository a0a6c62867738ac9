SELECT vehicle_id, count(*) AS detection_count, CAST(sum(total_defect_count) AS BIGINT) AS total_defects
FROM @fct_vehicle_defect_enriched@
WHERE has_defect_record
GROUP BY vehicle_id
