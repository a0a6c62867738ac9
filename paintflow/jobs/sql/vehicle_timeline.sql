WITH e AS (
    SELECT DISTINCT trim(body_id, ' ') AS vehicle_id, date_evt AS event_time, 'pass' AS kind, id AS source_id,
           rw_station_id AS place, CAST(NULL AS INTEGER) AS defects
    FROM station_passes
    UNION ALL
    SELECT trim(vehicle_id, ' '), arrived_at AT TIME ZONE 'Asia/Shanghai', 'position', first_seq, tag, NULL FROM @_stays@
    UNION ALL
    SELECT vehicle_id, detect_time, 'inspection', history_id, NULL, total_defect_count FROM @fct_vehicle_defect_detection@
)
SELECT vehicle_id, row_number() OVER w AS event_no, event_time, kind, source_id, place, defects,
       date_diff('microsecond', lag(event_time) OVER w, event_time) / 1e6 AS seconds_since_previous
FROM e WHERE vehicle_id LIKE '78%'
WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time NULLS LAST, kind, source_id)
