WITH d AS (
    SELECT model, CAST(date_trunc('week', detect_time) AS DATE) AS week_start, CAST(detect_time AS DATE) AS day, s.station, s.n
    FROM @fct_vehicle_defect_detection@,
         LATERAL (VALUES (1, station_1_defect_count), (2, station_2_defect_count), (3, station_3_defect_count),
                         (4, station_4_defect_count), (5, station_5_defect_count)) s(station, n)
),
w AS (SELECT model, week_start, station, count(*) AS inspections, avg(n) AS mean_defects FROM d GROUP BY ALL),
b AS (
    SELECT w.model, w.week_start, w.station, w.inspections, w.mean_defects, count(d.n) AS base_inspections,
           avg(d.n) AS base_mean, stddev_samp(d.n) AS base_stddev
    FROM w LEFT JOIN d ON d.model = w.model AND d.station = w.station AND d.day < w.week_start AND d.day >= w.week_start - 28
    GROUP BY ALL
)
SELECT model, week_start, station, inspections, mean_defects, base_inspections, base_mean, base_stddev,
       CASE WHEN base_stddev > 0 THEN (mean_defects - base_mean) / (base_stddev / sqrt(inspections)) END AS z_score,
       COALESCE(CASE WHEN base_stddev > 0 THEN (mean_defects - base_mean) / (base_stddev / sqrt(inspections)) > 3
                     WHEN base_stddev = 0 THEN mean_defects > base_mean END, false) AS is_raised
FROM b
