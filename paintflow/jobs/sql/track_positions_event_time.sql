WITH r AS (
    SELECT m.body_tag, u.applied, m.value,
           COALESCE(CASE WHEN regexp_full_match(m.ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                         THEN TRY_CAST(m.ts AS TIMESTAMPTZ) END, m.received_at) AS t
    FROM @route_messages@ m JOIN @_applied_updates@ u ON u.seq = m.seq
    WHERE u.applied IS NOT NULL
),
told AS (
    SELECT body_tag AS tag, applied, t, value, 1 AS is_new FROM r
    UNION ALL SELECT tag, 'body', vehicle_updated_at, raw_data, 0 FROM rb_positions
    UNION ALL SELECT tag, 'carrier', vehicle_updated_at, carrier_id, 0 FROM rb_positions
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tag, applied ORDER BY t DESC NULLS LAST, value DESC NULLS LAST, is_new) AS n FROM told
),
b AS (SELECT * FROM ranked WHERE n = 1 AND applied = 'body'),
c AS (SELECT * FROM ranked WHERE n = 1 AND applied = 'carrier')
SELECT p.id, p.plc, p.tag, p.rb_index, p.remark, p.process_area, c.value AS carrier_id, p.carrier_type,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 1, 14) ELSE p.vehicle_id END AS vehicle_id,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 15, 5) ELSE p.body_type END AS body_type,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 20, 4) ELSE p.color_code END AS color_code,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 24, 3) ELSE p.platform_code END AS platform_code,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 27, 1) ELSE p.black_roof_flag END AS black_roof_flag,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 28, 1) ELSE p.rework_flag END AS rework_flag,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 29, 1) ELSE p.reserved_1 END AS reserved_1,
       CASE WHEN b.is_new = 1 THEN substr(b.value, 30, 1) ELSE p.reserved_2 END AS reserved_2,
       b.value AS raw_data, p.position_created_at, GREATEST(b.t, c.t) AS vehicle_updated_at, b.t AS body_time, c.t AS carrier_time
FROM rb_positions p JOIN b ON b.tag = p.tag JOIN c ON c.tag = p.tag
