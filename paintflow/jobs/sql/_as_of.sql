SELECT max(vehicle_updated_at) FROM rb_positions
