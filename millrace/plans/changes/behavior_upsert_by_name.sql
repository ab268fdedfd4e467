WITH written AS (
    SELECT name, id FROM behavior WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT name, id FROM written
UNION ALL
SELECT name, id FROM user_directory ANTI JOIN written USING (name)
