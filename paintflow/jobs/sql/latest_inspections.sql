WITH e AS (SELECT * FROM @fct_vehicle_defect_enriched@ WHERE has_defect_record),
bt AS (
    SELECT body_type FROM e WHERE body_type IS NOT NULL
    GROUP BY body_type ORDER BY count(*) DESC, body_type LIMIT 1
)
SELECT vehicle_id, history_id, body_type, detect_time, total_defect_count, station_1_defect_count, station_2_defect_count
FROM e
WHERE body_type = (SELECT body_type FROM bt)
ORDER BY detect_time DESC NULLS LAST, history_id DESC
LIMIT 10
