SELECT (SELECT count(*) FROM @fct_vehicle_defect_detection@) AS detection_count,
       (SELECT count(*) FROM @fct_vehicle_defect_enriched@ WHERE has_defect_record) AS enriched_inspected,
       (SELECT count(*) FROM @fct_vehicle_defect_detection@)
         - (SELECT count(*) FROM @fct_vehicle_defect_enriched@ WHERE has_defect_record) AS gap
