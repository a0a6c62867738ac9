WITH p AS (SELECT DISTINCT id, rw_station_id, date_evt, skid_is_empty, body_id FROM station_passes)
SELECT rw_station_id, CAST(date_evt AS DATE) AS day, count(*) AS passes,
       count(DISTINCT CASE WHEN NOT COALESCE(skid_is_empty = 1, false) AND trim(body_id, ' ') <> '' THEN body_id END) AS bodies,
       count(*) FILTER (WHERE COALESCE(skid_is_empty = 1, false)) AS empty_skid_passes
FROM p GROUP BY 1, 2
