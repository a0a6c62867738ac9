SELECT vehicle_id, first_seen_at, last_seen_at, first_rw_station, last_rw_station, first_body_type,
       last_body_type, station_pass_count
FROM @rebuild_carbody_registry@
