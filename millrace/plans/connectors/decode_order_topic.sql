SELECT record_id, order_name, order_id AS id, topic_offset,
       date_trunc('millisecond', rowtime) AS rowtime
FROM order_records
