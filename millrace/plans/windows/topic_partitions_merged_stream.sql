WITH stamped AS (
    SELECT record_id, topic_partition, topic_offset, order_time, end_ms,
           max(make_timestamp(epoch_us(rowtime)))
               OVER (PARTITION BY topic_partition ORDER BY topic_offset, record_id) AS merged_at
    FROM order_feed LEFT JOIN order_lines USING (record_id)
),
merged AS (
    SELECT *, row_number() OVER earlier AS seq, max(order_time) OVER earlier - 1000 AS watermark_ms
    FROM stamped
    WINDOW earlier AS (ORDER BY merged_at, topic_partition, topic_offset, record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT record_id, merged_at, seq, watermark_ms,
       CASE WHEN order_time IS NULL THEN 'invalid'
            WHEN end_ms <= watermark_ms THEN 'late' ELSE 'kept' END AS status
FROM merged
