WITH RECURSIVE moves AS (
    SELECT change_id, old_row.id AS old_id, new_row.id AS new_id,
           row_number() OVER (ORDER BY arrived_at, change_id) AS seq
    FROM changes WHERE op = 'u' AND old_row.id != new_row.id
),
successors AS MATERIALIZED (
    SELECT m.seq, min(n.seq) AS next_seq, arg_min(n.new_id, n.seq) AS next_id
    FROM moves m JOIN moves n ON n.old_id = m.new_id AND n.seq > m.seq
    GROUP BY ALL
),
walks AS (
    SELECT change_id, old_id, new_id, seq, new_id AS reached_id, 1::BIGINT AS n_moves FROM moves
    UNION ALL
    SELECT change_id, old_id, new_id, next_seq, next_id, n_moves + 1
    FROM walks JOIN successors USING (seq)
)
SELECT change_id, old_id, new_id, arg_max(reached_id, n_moves) AS final_id, max(n_moves) AS n_moves
FROM walks
GROUP BY change_id, old_id, new_id
