SELECT order_id, coalesce(n_links, 0) AS n_links, coalesce(n_records, 0) AS n_records
FROM (SELECT order_id, count(*) AS n_links FROM links GROUP BY order_id)
FULL JOIN (SELECT order_id, count(*) AS n_records FROM order_records GROUP BY order_id)
USING (order_id)
WHERE order_id IS NOT NULL
