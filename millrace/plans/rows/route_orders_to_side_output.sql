SELECT record_id, if(order_id = 123, 'side', 'main') AS route, order_id, order_time, good_id
FROM order_lines
