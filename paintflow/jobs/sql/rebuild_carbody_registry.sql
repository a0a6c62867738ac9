WITH p AS (
    SELECT DISTINCT * FROM station_passes WHERE starts_with(body_id, '78')
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY body_id ORDER BY date_evt ASC NULLS LAST, id ASC) AS rn_first,
           row_number() OVER (PARTITION BY body_id ORDER BY date_evt DESC NULLS FIRST, id DESC) AS rn_last
    FROM p
), summ AS (
    SELECT body_id AS vehicle_id,
           min(date_evt) AS first_seen_at,
           max(date_evt) AS last_seen_at,
           max(CASE WHEN rn_first = 1 THEN rw_station_id END) AS first_rw_station,
           max(CASE WHEN rn_last = 1 THEN rw_station_id END) AS last_rw_station,
           max(CASE WHEN rn_first = 1 THEN body_type END) AS first_body_type,
           max(CASE WHEN rn_last = 1 THEN body_type END) AS last_body_type,
           CAST(count(*) AS INTEGER) AS station_pass_count
    FROM ranked GROUP BY body_id
), mds AS (
    SELECT body_id, mds_data,
           row_number() OVER (PARTITION BY body_id ORDER BY date_evt DESC NULLS FIRST, id DESC) AS rn
    FROM p WHERE length(mds_data) >= 140
), cp AS (
    SELECT body_id, rw_station_id, date_evt,
           row_number() OVER (PARTITION BY body_id ORDER BY date_evt DESC NULLS FIRST, id DESC) AS rn
    FROM p WHERE rw_station_id IN ('1J440RB', 'K3IS140', 'K2IS075', 'K1IS135')
), pins AS (
    SELECT composite_pin_no, min(project_vehicle_no) AS project_vehicle_no
    FROM project_orders WHERE composite_pin_no IS NOT NULL AND composite_pin_no <> ''
    GROUP BY composite_pin_no
)
SELECT s.vehicle_id, s.first_seen_at, s.last_seen_at, s.first_rw_station, s.last_rw_station,
       s.first_body_type, s.last_body_type, s.station_pass_count,
       substr(m.mds_data, 45, 5) AS body_type,
       substr(m.mds_data, 51, 3) AS platform_code,
       substr(m.mds_data, 59, 4) AS color_code,
       substr(m.mds_data, 137, 1) AS black_roof_flag,
       substr(m.mds_data, 139, 1) AS rework_flag,
       substr(m.mds_data, 138, 1) AS reserved_1,
       substr(m.mds_data, 140, 1) AS reserved_2,
       c.rw_station_id AS retention_checkpoint_station,
       c.date_evt AS retention_checkpoint_pass_at,
       pins.project_vehicle_no
FROM summ s
LEFT JOIN mds m ON m.body_id = s.vehicle_id AND m.rn = 1
LEFT JOIN cp c ON c.body_id = s.vehicle_id AND c.rn = 1
LEFT JOIN pins ON pins.composite_pin_no = substr(s.vehicle_id, 1, 13)
