SELECT change_id, diff, line_id, f.id, name, payload,
       greatest(f.arrived_at, m.arrived_at) AS joined_at
FROM messages m JOIN facts f ON f.id = m.id
WHERE f.arrived_at BETWEEN m.arrived_at - INTERVAL 1 HOUR AND m.arrived_at + INTERVAL 1 HOUR
