SELECT order_id, window_start, count(*) AS n_rows, count(DISTINCT good_id) AS n_goods,
       max(order_time) - min(order_time) AS span_ms, avg(order_time - start_ms) AS mean_offset_ms
FROM order_lines
GROUP BY order_id, window_start
