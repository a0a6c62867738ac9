WITH m AS (
    SELECT body_tag AS tag, seq, received_at, vehicle_id,
           lag(vehicle_id) OVER (PARTITION BY body_tag ORDER BY seq) AS prev,
           row_number() OVER (PARTITION BY body_tag ORDER BY seq) AS rn
    FROM @_applied_telegrams@
), s AS (
    SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM vehicle_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY tag ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stay
    FROM m
), g AS (
    SELECT tag, min(seq) AS first_seq, arg_min(received_at, seq) AS arrived_at, arg_min(vehicle_id, seq) AS vehicle_id, count(*) AS telegrams
    FROM s GROUP BY tag, stay
), l AS (
    SELECT *, lead(arrived_at) OVER (PARTITION BY tag ORDER BY first_seq) AS left_at FROM g
)
SELECT first_seq, tag, arrived_at, vehicle_id, left_at, (epoch_us(left_at) - epoch_us(arrived_at)) / 1e6 AS dwell_seconds, telegrams
FROM l
