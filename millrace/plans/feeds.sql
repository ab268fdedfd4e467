-- The decoded feeds, for DuckDB. Times are plain timestamps in UTC.
WITH json_topics AS (
    SELECT 'user_behavior' AS topic, '$.name' AS text_path, * FROM user_behavior
    UNION ALL
    SELECT 'order_info', '$.orderName', * FROM order_info
),
json_objects AS (
    SELECT * REPLACE (make_timestamp(epoch_us(rowtime)) AS rowtime,
                      make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS object
    FROM json_topics
),
json_records AS (
    SELECT *,
           json_extract_string(object, text_path) AS name,
           json_extract_string(object, '$.aptime') AS aptime,
           json_extract_string(object, '$.id') AS id_text,
           TRY_CAST(regexp_extract(id_text, '^[+-]?[0-9]+$') AS BIGINT) AS id
    FROM json_objects
),
behavior AS (
    SELECT *, strftime(rowtime, '%Y-%m-%d') AS dt, strftime(rowtime, '%H') AS tim,
           date_trunc('hour', rowtime) + INTERVAL 1 HOUR AS hour_end
    FROM json_records WHERE topic = 'user_behavior' AND object IS NOT NULL
),
order_records AS (
    SELECT record_id, topic_offset, rowtime, arrived_at, id AS order_id, name AS order_name
    FROM json_records WHERE topic = 'order_info' AND object IS NOT NULL
),
raw_lines AS NOT MATERIALIZED (
    SELECT 'order_feed' AS feed, record_id AS line_id, arrived_at, payload AS line FROM order_feed
    UNION ALL SELECT 'link_lines', line_id, arrived_at, line FROM link_lines
    UNION ALL SELECT 'fact_lines', line_id, arrived_at, line FROM fact_lines
    UNION ALL SELECT 'left_times', line_id, arrived_at, line FROM left_times
    UNION ALL SELECT 'right_times', line_id, arrived_at, line FROM right_times
    UNION ALL SELECT 'left_words', line_id, arrived_at, line FROM left_words
    UNION ALL SELECT 'right_words', line_id, arrived_at, line FROM right_words
),
split_lines AS NOT MATERIALIZED (
    SELECT feed, line_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN regexp_full_match(line, ',+') THEN []
                ELSE string_split(rtrim(line, ','), ',') END AS pieces,
           [TRY_CAST(regexp_extract(p, '^[+-]?[0-9]+$') AS BIGINT) FOR p IN pieces] AS numbers
    FROM raw_lines
),
order_lines AS (
    SELECT line_id AS record_id, arrived_at,
           numbers[1] AS order_id, numbers[2] AS order_time, numbers[3] AS good_id,
           order_time - order_time % 5000 AS start_ms, start_ms + 5000 AS end_ms,
           make_timestamp(start_ms * 1000) AS window_start,
           make_timestamp(end_ms * 1000) AS window_end,
           max(numbers[2]) OVER (ORDER BY arrived_at, line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_ms
    FROM split_lines
    WHERE feed = 'order_feed' AND numbers[1] IS NOT NULL AND numbers[3] IS NOT NULL
      AND numbers[2] BETWEEN 0 AND 4102444799999
),
links AS (
    SELECT line_id, arrived_at, numbers[1] AS user_id, numbers[2] AS order_id
    FROM split_lines WHERE feed = 'link_lines' AND numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
),
facts AS (
    SELECT line_id, arrived_at, numbers[1] AS id, pieces[2] AS payload
    FROM split_lines WHERE feed = 'fact_lines' AND numbers[1] IS NOT NULL AND len(pieces) > 1
),
readings AS (
    SELECT replace(feed, '_times', '') AS side, line_id, arrived_at,
           pieces[1] AS device, numbers[2] AS ms
    FROM split_lines
    WHERE feed IN ('left_times', 'right_times') AND numbers[2] BETWEEN 0 AND 4102444799999
),
tokens AS (
    SELECT replace(feed, '_words', '') AS side, line_id, arrived_at,
           (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos, unnest(pieces) AS word
    FROM split_lines WHERE feed IN ('left_words', 'right_words')
),
changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM user_info
),
messages AS (
    SELECT change_id, arrived_at, op, changed_local, -1 AS diff,
           old_row.id AS id, old_row.name AS name
    FROM changes WHERE op IN ('u', 'd') AND old_row IS NOT NULL
    UNION ALL
    SELECT change_id, arrived_at, op, changed_local, 1, new_row.id, new_row.name
    FROM changes WHERE op IN ('r', 'c', 'u') AND new_row IS NOT NULL
),
current_users AS (
    SELECT id, name, sum(diff)::BIGINT AS copies FROM messages GROUP BY ALL HAVING sum(diff) > 0
)
