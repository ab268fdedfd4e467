WITH last_of_instant AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY id, arrived_at ORDER BY change_id DESC, diff DESC) = 1
)
SELECT b.record_id, b.id,
       CASE m.diff WHEN 1 THEN 'present' WHEN -1 THEN 'removed' ELSE 'unknown' END AS user_state,
       if(m.diff = 1, m.name, NULL) AS user_name, m.change_id
FROM behavior b ASOF LEFT JOIN last_of_instant m ON m.id = b.id AND m.arrived_at <= b.arrived_at
