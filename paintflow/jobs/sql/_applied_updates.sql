WITH r AS (
    SELECT m.body_tag, m.seq, m.kind, m.value, m.value_is_number, u.update_time
    FROM @route_messages@ m JOIN @resolve_update_time@ u ON u.seq = m.seq
)
SELECT body_tag, seq, update_time, value,
       CASE WHEN kind = 'body' AND NOT value_is_number AND length(value) = 30 THEN 'body'
            WHEN kind = 'carrier' AND ((value_is_number AND TRY_CAST(value AS DOUBLE) <> 0) OR (NOT value_is_number AND value <> ''))
            THEN 'carrier' END AS applied
FROM r
