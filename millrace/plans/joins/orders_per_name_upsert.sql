SELECT name, sum(copies)::BIGINT AS n_rows, count(DISTINCT order_id) AS n_orders
FROM links
JOIN current_users ON id = user_id
JOIN order_records USING (order_id)
WHERE name IS NOT NULL
GROUP BY name
