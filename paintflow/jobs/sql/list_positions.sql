SELECT * FROM rb_positions
