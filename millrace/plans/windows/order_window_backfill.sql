SELECT order_id, window_start, list(good_id ORDER BY order_time, good_id) AS good_ids,
       count(*) AS n_rows, count(*) FILTER (end_ms <= earlier_ms - 1000) AS n_late,
       CASE WHEN n_late = 0 THEN 'complete' WHEN n_late = n_rows THEN 'missing' ELSE 'short' END
           AS live_state
FROM order_lines
GROUP BY order_id, window_start
