SELECT user_id, order_id, name, order_name
FROM links
JOIN (SELECT id AS user_id, name, unnest(range(copies)) FROM current_users) USING (user_id)
JOIN order_records USING (order_id)
