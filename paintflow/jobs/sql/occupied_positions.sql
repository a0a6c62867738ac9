SELECT * FROM rb_positions WHERE vehicle_id IS NOT NULL
