SELECT order_id, window_start, window_end, count(*) AS n_rows,
       list(good_id ORDER BY order_time, good_id) AS good_ids,
       order_id::VARCHAR AS result, if(order_id = 123, 'side', 'main') AS route
FROM order_lines
WHERE (end_ms <= earlier_ms - 1000) IS NOT TRUE
GROUP BY order_id, window_start, window_end
