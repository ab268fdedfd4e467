SELECT record_id, order_id, order_time, good_id,
       make_timestamp(order_time // 1000 * 1000000) AS order_second,
       strftime(order_second, '%Y-%m-%d') AS dt, strftime(order_second, '%H') AS tim
FROM order_lines
