WITH t AS (SELECT * FROM @_applied_telegrams@),
d AS (SELECT * FROM @fct_vehicle_defect_detection@),
c AS (
    SELECT d.history_id, t.seq, t.body_tag, t.received_at
    FROM d JOIN t ON trim(t.vehicle_id, ' ') = d.vehicle_id
                 AND (t.received_at AT TIME ZONE 'Asia/Shanghai') <= d.detect_time
), b AS (
    SELECT history_id, arg_max(body_tag, seq) AS tag, arg_max(received_at, seq) AS seen_at FROM c GROUP BY history_id
)
SELECT d.history_id, d.vehicle_id, d.detect_time, b.tag, p.id AS position_id, b.seen_at
FROM d
LEFT JOIN b ON b.history_id = d.history_id
LEFT JOIN (SELECT tag, min(id) AS id FROM rb_positions GROUP BY tag) p ON p.tag = b.tag
