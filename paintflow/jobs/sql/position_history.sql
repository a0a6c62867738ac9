WITH m AS (
    SELECT p.id AS position_id, r.seq, r.kind, r.received_at, r.value, p.tag
    FROM @route_messages@ r JOIN rb_positions p ON p.tag = r.body_tag
    WHERE (r.kind = 'body' AND NOT r.value_is_number AND length(r.value) = 30)
       OR (r.kind = 'carrier' AND ((r.value_is_number AND TRY_CAST(r.value AS DOUBLE) <> 0) OR (NOT r.value_is_number AND r.value <> '')))
    UNION ALL
    SELECT id, NULL, 'stored', NULL, NULL, tag FROM rb_positions
), s AS (
    SELECT m.*, last_value(CASE WHEN kind = 'body' THEN value END IGNORE NULLS) OVER w AS body,
           last_value(CASE WHEN kind = 'carrier' THEN value END IGNORE NULLS) OVER w AS carrier,
           lead(received_at) OVER (PARTITION BY position_id ORDER BY seq NULLS FIRST) AS valid_to
    FROM m
    WINDOW w AS (PARTITION BY position_id ORDER BY seq NULLS FIRST ROWS UNBOUNDED PRECEDING)
)
SELECT s.position_id, s.seq, s.kind, s.tag, s.received_at AS valid_from, s.valid_to, coalesce(s.carrier, p.carrier_id) AS carrier_id,
       CASE WHEN body IS NULL THEN p.vehicle_id ELSE substr(body, 1, 14) END AS vehicle_id,
       CASE WHEN body IS NULL THEN p.body_type ELSE substr(body, 15, 5) END AS body_type,
       CASE WHEN body IS NULL THEN p.color_code ELSE substr(body, 20, 4) END AS color_code,
       CASE WHEN body IS NULL THEN p.platform_code ELSE substr(body, 24, 3) END AS platform_code,
       CASE WHEN body IS NULL THEN p.black_roof_flag ELSE substr(body, 27, 1) END AS black_roof_flag,
       CASE WHEN body IS NULL THEN p.rework_flag ELSE substr(body, 28, 1) END AS rework_flag
FROM s JOIN rb_positions p ON p.id = s.position_id
