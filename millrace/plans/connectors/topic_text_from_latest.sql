WITH starts AS (
    SELECT topic_partition, max(topic_offset) AS skip_to
    FROM order_feed
    WHERE epoch_us(arrived_at) // 86400000000
          = (SELECT min(epoch_us(arrived_at)) // 86400000000 FROM order_feed)
    GROUP BY ALL
)
SELECT topic_partition, topic_offset, payload
FROM order_feed LEFT JOIN starts USING (topic_partition)
WHERE skip_to IS NULL OR topic_offset > skip_to
