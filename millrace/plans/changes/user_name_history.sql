SELECT change_id, id, name, count(*) FILTER (diff > 0) OVER history AS version,
       arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
FROM messages
WHERE id IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY arrived_at, change_id, diff)
QUALIFY diff > 0
