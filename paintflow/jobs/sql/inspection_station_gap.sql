WITH c AS (
    SELECT d.history_id, p.id, p.rw_station_id, p.date_evt,
           row_number() OVER (PARTITION BY d.history_id ORDER BY p.date_evt DESC, p.id DESC) AS place
    FROM @fct_vehicle_defect_detection@ d
    JOIN station_passes p ON p.body_id = d.vehicle_id AND p.date_evt <= d.detect_time
)
SELECT d.history_id, d.vehicle_id, d.detect_time, c.id AS last_pass_id, c.rw_station_id AS last_rw_station,
       c.date_evt AS last_pass_at, date_diff('microsecond', c.date_evt, d.detect_time) / 1e6 AS gap_seconds
FROM @fct_vehicle_defect_detection@ d
LEFT JOIN c ON c.history_id = d.history_id AND c.place = 1
