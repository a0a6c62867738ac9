SELECT CAST(date_trunc('month', detect_time) AS TIMESTAMP) AS month, body_type,
       CAST(round(CAST(sum(total_defect_count) AS DECIMAL(38, 10)) / count(*), 2) AS DECIMAL(10, 2)) AS avg_defects,
       count(*) AS detection_count
FROM @fct_vehicle_defect_enriched@
WHERE has_defect_record
GROUP BY 1, 2
