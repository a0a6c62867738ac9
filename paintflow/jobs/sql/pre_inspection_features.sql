WITH d AS (SELECT * FROM @fct_vehicle_defect_detection@),
p AS (
    SELECT d.history_id, count(DISTINCT p.id) AS passes, count(DISTINCT p.rw_station_id) AS stations
    FROM d JOIN station_passes p
      ON p.body_id = d.vehicle_id AND p.date_evt > d.detect_time - INTERVAL 24 HOUR AND p.date_evt <= d.detect_time
    GROUP BY 1
), s AS (
    SELECT d.history_id, s.tag,
           date_diff('microsecond', greatest(s.arrived_at AT TIME ZONE 'Asia/Shanghai', d.detect_time - INTERVAL 24 HOUR),
                     least(coalesce(s.left_at AT TIME ZONE 'Asia/Shanghai', d.detect_time), d.detect_time)) AS us
    FROM d JOIN @_stays@ s ON trim(s.vehicle_id, ' ') = d.vehicle_id
    WHERE s.left_at IS NULL OR s.left_at > s.arrived_at
), t AS (
    SELECT history_id, count(DISTINCT tag) AS positions, sum(us) / 1e6 AS total, max(us) / 1e6 AS longest
    FROM s WHERE us > 0 GROUP BY 1
)
SELECT d.history_id, d.vehicle_id, d.detect_time, coalesce(p.passes, 0) AS passes, coalesce(p.stations, 0) AS stations,
       coalesce(t.positions, 0) AS positions, coalesce(t.total, 0) AS dwell_seconds,
       coalesce(t.longest, 0) AS longest_dwell_seconds, d.total_defect_count
FROM d LEFT JOIN p ON p.history_id = d.history_id LEFT JOIN t ON t.history_id = d.history_id
