SELECT greatest(l.arrived_at, m.arrived_at, o.arrived_at) AS changed_at,
       l.user_id, l.order_id, m.name, o.order_name, sum(m.diff)::BIGINT AS diff
FROM links l
JOIN messages m ON m.id = l.user_id
JOIN order_records o ON o.order_id = l.order_id
GROUP BY ALL
HAVING sum(m.diff) != 0
