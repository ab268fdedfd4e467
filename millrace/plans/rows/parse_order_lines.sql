WITH checked AS (
    SELECT line_id, numbers,
           CASE WHEN pieces IS NULL THEN 'null_payload'
                WHEN len(pieces) < 3 THEN 'missing_field'
                WHEN list_count(numbers[1:3]) < 3 THEN 'not_integer'
                WHEN numbers[2] NOT BETWEEN 0 AND 4102444799999 THEN 'bad_time' END AS error
    FROM split_lines WHERE feed = 'order_feed'
)
SELECT line_id AS record_id,
       if(error IS NULL, numbers[1], NULL) AS order_id,
       if(error IS NULL, numbers[2], NULL) AS order_time,
       if(error IS NULL, numbers[3], NULL) AS good_id,
       error
FROM checked
