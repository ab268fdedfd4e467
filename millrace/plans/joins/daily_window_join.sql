SELECT change_id, diff, line_id, f.id, f.arrived_at::DATE::TIMESTAMP AS window_start, name, payload
FROM messages m JOIN facts f ON f.id = m.id AND f.arrived_at::DATE = m.arrived_at::DATE
