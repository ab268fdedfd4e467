SELECT line_id, record_id, user_id, order_id, order_name
FROM links JOIN order_records USING (order_id)
