SELECT record_id, order_id, order_time, good_id, end_ms AS window_end_ms,
       earlier_ms - 1000 AS watermark_ms
FROM order_lines
WHERE end_ms <= earlier_ms - 1000
