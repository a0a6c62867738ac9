WITH d AS (SELECT * FROM @fct_vehicle_defect_detection@),
z AS (
    SELECT model, 1 AS station, sum(station_1_defect_count) AS defects FROM d GROUP BY model
    UNION ALL SELECT model, 2, sum(station_2_defect_count) FROM d GROUP BY model
    UNION ALL SELECT model, 3, sum(station_3_defect_count) FROM d GROUP BY model
    UNION ALL SELECT model, 4, sum(station_4_defect_count) FROM d GROUP BY model
    UNION ALL SELECT model, 5, sum(station_5_defect_count) FROM d GROUP BY model
)
SELECT model, CAST(station AS INTEGER) AS station, CAST(defects AS BIGINT) AS defects,
       CASE WHEN sum(defects) OVER (PARTITION BY model) <> 0 THEN defects / sum(defects) OVER (PARTITION BY model) END AS share,
       CAST(rank() OVER (PARTITION BY model ORDER BY defects DESC) AS INTEGER) AS zone_rank
FROM z
