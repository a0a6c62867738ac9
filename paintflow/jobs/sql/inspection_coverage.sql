SELECT has_defect_record, count(*) AS row_count FROM @fct_vehicle_defect_enriched@ GROUP BY 1
