SELECT record_id, dt, tim, name, id,
       max(rowtime) OVER earlier - INTERVAL 2 SECOND AS watermark,
       row_number() OVER (PARTITION BY dt, tim ORDER BY arrived_at, record_id) AS n_rows_after
FROM behavior
WINDOW earlier AS (ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY watermark > hour_end
