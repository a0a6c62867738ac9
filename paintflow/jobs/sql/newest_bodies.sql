SELECT * FROM @rebuild_carbody_registry@
ORDER BY first_seen_at DESC NULLS LAST, vehicle_id DESC
LIMIT 10
