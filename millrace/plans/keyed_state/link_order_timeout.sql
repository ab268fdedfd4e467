WITH records AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, record_id) AS seq FROM order_records
)
SELECT l.line_id, l.order_id,
       CASE WHEN o.arrived_at <= l.arrived_at THEN 'known'
            WHEN o.arrived_at > l.arrived_at THEN 'waited'
            ELSE 'timeout' END AS status,
       o.record_id, o.order_name,
       if(o.seq IS NULL, l.arrived_at + INTERVAL 60 SECOND, greatest(l.arrived_at, o.arrived_at))
           AS emitted_at
FROM links l
LEFT JOIN records o
       ON o.order_id = l.order_id
      AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) < 60000000
QUALIFY row_number() OVER (PARTITION BY l.line_id
                           ORDER BY if(o.arrived_at <= l.arrived_at, -o.seq, o.seq)) = 1
