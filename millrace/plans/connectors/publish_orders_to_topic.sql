SELECT record_id AS source_id, order_id::VARCHAR AS record_key,
       printf('{"orderId":%d,"orderTime":%d,"goodId":%d}', order_id, order_time, good_id) AS payload
FROM order_lines
