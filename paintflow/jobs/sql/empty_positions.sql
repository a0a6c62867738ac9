SELECT * FROM rb_positions WHERE vehicle_id IS NULL
