SELECT i.history_id, i.model, i.serial_number, i.date_time, i.color_code, i.tunnel, i.cycle,
       CAST(COALESCE(c.s1, 0) AS INTEGER) AS station_1_defect_count,
       CAST(COALESCE(c.s2, 0) AS INTEGER) AS station_2_defect_count,
       CAST(COALESCE(c.s3, 0) AS INTEGER) AS station_3_defect_count,
       CAST(COALESCE(c.s4, 0) AS INTEGER) AS station_4_defect_count,
       CAST(COALESCE(c.s5, 0) AS INTEGER) AS station_5_defect_count,
       CAST(COALESCE(c.s1, 0) + COALESCE(c.s2, 0) + COALESCE(c.s3, 0) + COALESCE(c.s4, 0) + COALESCE(c.s5, 0) AS INTEGER) AS total_defect_count
FROM inspections i
LEFT JOIN (
    SELECT history_id,
           count(*) FILTER (WHERE station = 1) AS s1,
           count(*) FILTER (WHERE station = 2) AS s2,
           count(*) FILTER (WHERE station = 3) AS s3,
           count(*) FILTER (WHERE station = 4) AS s4,
           count(*) FILTER (WHERE station = 5) AS s5
    FROM inspection_defects
    WHERE diameter > 0
    GROUP BY history_id
) c ON c.history_id = i.history_id
