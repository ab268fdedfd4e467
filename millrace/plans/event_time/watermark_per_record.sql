SELECT record_id, rowtime, max(rowtime) OVER earlier - INTERVAL 2 SECOND AS watermark,
       (rowtime < watermark) IS TRUE AS is_behind
FROM order_records
WINDOW earlier AS (ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
