SELECT line_id, pos, word, 1 AS n FROM tokens WHERE side = 'right'
