WITH d AS (SELECT * FROM @fct_vehicle_defect_detection@),
s AS (
    SELECT model, avg(total_defect_count) AS model_mean, stddev_samp(total_defect_count) AS model_stddev
    FROM d GROUP BY model
)
SELECT d.history_id, d.vehicle_id, d.model, d.total_defect_count, s.model_mean, s.model_stddev,
       (d.total_defect_count - s.model_mean) / s.model_stddev AS z_score
FROM d JOIN s ON s.model = d.model
WHERE s.model_stddev > 0 AND d.total_defect_count > s.model_mean + 3 * s.model_stddev
