SELECT order_id, window_start, count(*) AS n_rows, if(order_id = 123, 'side', 'main') AS route
FROM order_lines
WHERE (end_ms <= earlier_ms - 1000) IS NOT TRUE
GROUP BY order_id, window_start
