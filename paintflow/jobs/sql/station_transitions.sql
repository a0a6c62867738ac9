WITH p AS (
    SELECT DISTINCT id, body_id, date_evt, rw_station_id FROM station_passes
    WHERE body_id LIKE '78%' AND date_evt IS NOT NULL
), s AS (
    SELECT body_id, rw_station_id AS from_station, lead(rw_station_id) OVER w AS to_station,
           lead(id) OVER w AS next_id, date_diff('microsecond', date_evt, lead(date_evt) OVER w) / 1e6 AS seconds
    FROM p WINDOW w AS (PARTITION BY body_id ORDER BY date_evt, id)
), g AS (
    SELECT from_station, to_station, count(*) AS transitions, count(DISTINCT body_id) AS bodies,
           quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
    FROM s WHERE next_id IS NOT NULL GROUP BY 1, 2
)
SELECT from_station, to_station, transitions, bodies, transitions / sum(transitions) OVER (PARTITION BY from_station) AS share,
       median_seconds, p90_seconds
FROM g
