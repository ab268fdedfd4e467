WITH windows AS (
    SELECT order_id, window_start, window_end, count(*) AS n_rows FROM order_lines GROUP BY ALL
)
SELECT w.order_id, w.window_start, o.order_name, w.n_rows,
       if(w.order_id = 123, 'side', 'main') AS route
FROM windows w LEFT JOIN order_records o ON o.order_id = w.order_id AND o.rowtime < w.window_end
QUALIFY row_number() OVER (PARTITION BY w.order_id, w.window_start
                           ORDER BY o.rowtime DESC, o.record_id DESC) = 1
