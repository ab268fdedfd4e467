WITH message_groups AS (
    SELECT id, time_bucket(INTERVAL 2 MINUTE, arrived_at) AS window_start,
           list(name ORDER BY arrived_at, change_id, diff) AS names,
           list(diff ORDER BY arrived_at, change_id, diff) AS diffs
    FROM messages WHERE id IS NOT NULL GROUP BY ALL
),
fact_groups AS (
    SELECT id, time_bucket(INTERVAL 2 MINUTE, arrived_at) AS window_start,
           list(payload ORDER BY arrived_at, line_id) AS payloads
    FROM facts GROUP BY ALL
)
SELECT id, window_start, coalesce(names, []) AS names, coalesce(diffs, []) AS diffs,
       coalesce(payloads, []) AS payloads
FROM message_groups FULL JOIN fact_groups USING (id, window_start)
