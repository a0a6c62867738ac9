SELECT vehicle_id, retention_checkpoint_station, retention_checkpoint_pass_at
FROM @rebuild_carbody_registry@
WHERE retention_checkpoint_station IS NOT NULL
