WITH r AS (SELECT * FROM @rebuild_carbody_registry@),
a AS (SELECT max(date_evt) AS at FROM station_passes)
SELECT r.vehicle_id, r.retention_checkpoint_station, r.retention_checkpoint_pass_at,
       epoch_us(a.at - r.retention_checkpoint_pass_at) / 3.6e9 AS dwell_hours
FROM r, a
WHERE r.retention_checkpoint_pass_at IS NOT NULL
  AND r.last_seen_at = r.retention_checkpoint_pass_at
  AND epoch_us(a.at - r.retention_checkpoint_pass_at) / 3.6e9 >= 24
