SELECT p.process_area, CAST(s.arrived_at AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, count(*) AS stays,
       count(DISTINCT s.vehicle_id) AS vehicles, quantile_cont(s.dwell_seconds, 0.5) AS median_dwell_seconds,
       quantile_cont(s.dwell_seconds, 0.9) AS p90_dwell_seconds
FROM @_stays@ s
JOIN rb_positions p ON p.tag = s.tag AND p.id = (SELECT min(q.id) FROM rb_positions q WHERE q.tag = p.tag)
WHERE s.left_at IS NOT NULL AND trim(s.vehicle_id, ' ') <> '' AND s.vehicle_id <> repeat('-', 14)
GROUP BY 1, 2
