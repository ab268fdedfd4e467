SELECT line_id, record_id, user_id, order_id, order_name,
       floor((epoch_us(o.rowtime) - epoch_us(l.arrived_at)) / 1000)::BIGINT AS gap_ms
FROM links l JOIN order_records o USING (order_id)
WHERE o.rowtime BETWEEN l.arrived_at - INTERVAL 1 HOUR AND l.arrived_at + INTERVAL 1 HOUR
