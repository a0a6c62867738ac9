SELECT tag, arrived_at, vehicle_id, left_at, dwell_seconds, telegrams FROM @_stays@
