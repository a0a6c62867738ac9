WITH a AS (SELECT * FROM @_applied_updates@ WHERE applied = 'body'),
lb AS (SELECT body_tag, arg_max(value, seq) AS v, arg_max(update_time, seq) AS t FROM a GROUP BY body_tag)
SELECT p.id, p.plc, p.tag, p.rb_index, p.remark, p.process_area, p.carrier_id, p.carrier_type,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 1, 14) ELSE p.vehicle_id END AS vehicle_id,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 15, 5) ELSE p.body_type END AS body_type,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 20, 4) ELSE p.color_code END AS color_code,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 24, 3) ELSE p.platform_code END AS platform_code,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 27, 1) ELSE p.black_roof_flag END AS black_roof_flag,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 28, 1) ELSE p.rework_flag END AS rework_flag,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 29, 1) ELSE p.reserved_1 END AS reserved_1,
       CASE WHEN lb.body_tag IS NOT NULL THEN substr(lb.v, 30, 1) ELSE p.reserved_2 END AS reserved_2,
       CASE WHEN lb.body_tag IS NOT NULL THEN lb.v ELSE p.raw_data END AS raw_data,
       p.position_created_at,
       COALESCE(lb.t, p.vehicle_updated_at) AS vehicle_updated_at
FROM rb_positions p LEFT JOIN lb ON lb.body_tag = p.tag
