SELECT tunnel, cycle, count(*) AS inspections, CAST(sum(total_defect_count) AS BIGINT) AS total_defects,
       sum(total_defect_count) / count(*) AS mean_defects
FROM @fct_vehicle_defect_detection@
GROUP BY 1, 2
