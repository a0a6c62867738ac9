WITH v AS (
    SELECT vehicle_id, count(*) FILTER (WHERE has_defect_record) AS inspections,
           COALESCE(sum(total_defect_count), 0) AS defects
    FROM @mart_vehicle_quality_360@ WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
SELECT p.current_process_area, count(*) AS real_vehicle_count,
       CAST(COALESCE(sum(v.inspections), 0) AS BIGINT) AS inspection_count,
       CAST(COALESCE(sum(v.defects), 0) AS BIGINT) AS total_defect_count
FROM @dim_vehicle_profile@ p LEFT JOIN v ON v.vehicle_id = p.vehicle_id
GROUP BY 1
