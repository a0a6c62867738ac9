SELECT * FROM rb_positions
WHERE rb_index = (SELECT rb_index FROM rb_positions ORDER BY id LIMIT 1)
ORDER BY id LIMIT 1
