SELECT line_id, record_id, name, user_id, order_id, order_name, copies
FROM links
JOIN current_users ON id = user_id
JOIN order_records USING (order_id)
