SELECT black_roof IS NOT NULL AS is_black_roof, count(*) AS inspections,
       CAST(sum(station_3_defect_count) AS BIGINT) AS roof_defects,
       sum(station_3_defect_count) / count(*) AS mean_roof_defects
FROM @fct_vehicle_defect_detection@
GROUP BY 1
