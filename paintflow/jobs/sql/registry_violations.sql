WITH r AS (SELECT * FROM @rebuild_carbody_registry@)
SELECT count(*) FILTER (WHERE first_seen_at > last_seen_at) AS first_after_last,
       count(*) FILTER (WHERE NOT COALESCE(starts_with(vehicle_id, '78'), false)) AS non_78_prefix,
       (SELECT count(*) FROM (SELECT vehicle_id FROM r GROUP BY vehicle_id HAVING count(*) > 1)) AS duplicate_ids
FROM r
