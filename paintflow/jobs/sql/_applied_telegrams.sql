SELECT * FROM @decode_body_telegrams@ WHERE body_tag IN (SELECT tag FROM rb_positions WHERE tag IS NOT NULL)
