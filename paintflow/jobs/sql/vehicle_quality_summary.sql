WITH s AS (
    SELECT trim(serial_number, ' ') AS vehicle_id, count(*) AS n, sum(total_defect_count) AS d
    FROM @attach_model_attributes@ WHERE serial_number IS NOT NULL GROUP BY 1
)
SELECT p.vehicle_id, COALESCE(s.n, 0) AS inspection_count, CAST(COALESCE(s.d, 0) AS BIGINT) AS total_defects,
       CASE WHEN COALESCE(s.d, 0) = 0 THEN '合格' ELSE '不合格' END AS quality_status
FROM @dim_vehicle_profile@ p LEFT JOIN s ON s.vehicle_id = p.vehicle_id
