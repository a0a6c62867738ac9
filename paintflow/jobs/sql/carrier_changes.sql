WITH a AS (
    SELECT body_tag AS tag, seq, update_time, value
    FROM @_applied_updates@
    WHERE applied = 'carrier' AND body_tag IN (SELECT tag FROM rb_positions WHERE tag IS NOT NULL)
), s AS (
    SELECT tag, CAST(-9223372036854775808 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS update_time, carrier_id AS value
    FROM rb_positions
    UNION ALL SELECT tag, seq, update_time, value FROM a
), m AS (
    SELECT *, lag(value) OVER (PARTITION BY tag ORDER BY seq) AS prev,
           row_number() OVER (PARTITION BY tag ORDER BY seq) AS rn
    FROM s
), ch AS (
    SELECT tag, count(*) AS changes, arg_max(update_time, seq) AS last_changed_at
    FROM m WHERE rn > 1 AND value IS DISTINCT FROM prev GROUP BY tag
)
SELECT p.id AS position_id, p.tag, p.carrier_id AS start_carrier_id, COALESCE(ch.changes, 0) AS changes, ch.last_changed_at
FROM rb_positions p LEFT JOIN ch ON ch.tag = p.tag
