WITH t AS (
    SELECT * FROM @decode_body_telegrams@ WHERE body_tag IN (SELECT tag FROM rb_positions WHERE tag IS NOT NULL)
), c AS (
    SELECT 'body_type' AS kind, body_type AS code, received_at FROM t
    UNION ALL SELECT 'color_code', color_code, received_at FROM t
    UNION ALL SELECT 'platform_code', platform_code, received_at FROM t
), g AS (
    SELECT kind, code, min(received_at) AS first_seen FROM c GROUP BY kind, code
)
SELECT kind, code,
       CASE kind WHEN 'body_type' THEN '未定义车型-' WHEN 'color_code' THEN '未定义颜色-' ELSE '未定义平台-' END || code AS name,
       false AS is_defined, first_seen
FROM g
WHERE NOT EXISTS (SELECT 1 FROM vehicle_codes v WHERE v.kind = g.kind AND v.code = g.code)
