WITH deciding AS (
    SELECT name, id, diff FROM messages WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name
                               ORDER BY arrived_at DESC, change_id DESC, diff DESC) = 1
)
SELECT name, id FROM deciding WHERE diff > 0
UNION ALL
SELECT name, id FROM user_directory ANTI JOIN deciding USING (name)
