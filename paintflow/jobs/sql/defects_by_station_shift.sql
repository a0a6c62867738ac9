WITH d AS (SELECT history_id, vehicle_id, detect_time, total_defect_count FROM @fct_vehicle_defect_detection@),
b AS (
    SELECT d.*, (SELECT max(e.detect_time) FROM d e WHERE e.vehicle_id = d.vehicle_id AND e.detect_time < d.detect_time) AS earlier
    FROM d
), j AS (
    SELECT DISTINCT p.rw_station_id, p.shift_nr, b.history_id, b.total_defect_count
    FROM b JOIN station_passes p ON p.body_id = b.vehicle_id AND p.date_evt <= b.detect_time
                                AND (b.earlier IS NULL OR p.date_evt > b.earlier)
), a AS (
    SELECT avg(total_defect_count) AS mean FROM (SELECT DISTINCT history_id, total_defect_count FROM j)
)
SELECT rw_station_id, shift_nr, count(*) AS inspections, CAST(sum(total_defect_count) AS BIGINT) AS total_defects,
       sum(total_defect_count) / count(*) AS mean_defects,
       (sum(total_defect_count) / count(*)) / nullif((SELECT mean FROM a), 0) AS lift
FROM j GROUP BY 1, 2
