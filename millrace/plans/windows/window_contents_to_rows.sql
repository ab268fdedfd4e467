SELECT order_id, window_start, good_id, window_end, count(*) AS quantity,
       (sum(count(*)) OVER (PARTITION BY order_id, window_start))::BIGINT AS window_rows,
       (row_number() OVER (PARTITION BY order_id, window_start
                           ORDER BY min(order_time), good_id))::INTEGER AS place
FROM order_lines
GROUP BY order_id, window_start, window_end, good_id
