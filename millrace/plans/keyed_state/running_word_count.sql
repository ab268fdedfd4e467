SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS running_count
FROM tokens
WHERE side = 'left'
