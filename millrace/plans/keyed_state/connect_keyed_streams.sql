WITH connected AS (
    SELECT 'fact' AS side, line_id, arrived_at, id AS user_id, payload, NULL AS order_id FROM facts
    UNION ALL
    SELECT 'link', line_id, arrived_at, user_id, NULL, order_id FROM links
)
SELECT side, line_id, user_id, payload, order_id,
       row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, side, line_id) AS key_seq
FROM connected
