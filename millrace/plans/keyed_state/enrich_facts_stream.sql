-- A row with no arrival from the other side in the past minute is certainly stored. From there
-- on its side is stored and the other side emits, until the next such row.
WITH arrivals AS (
    SELECT id, arrived_at, false AS is_fact, change_id AS cause_id, diff,
           {'name': name, 'proctime': arrived_at, 'diff': diff} AS message
    FROM messages WHERE id IS NOT NULL
    UNION ALL
    SELECT id, arrived_at, true, line_id, 0, NULL FROM facts
),
seen AS (
    SELECT *, row_number() OVER so_far AS seq,
           last_value(message IGNORE NULLS) OVER so_far AS sent,
           if(is_fact, max(arrived_at) FILTER (NOT is_fact) OVER so_far,
                       max(arrived_at) FILTER (is_fact) OVER so_far) AS other_at
    FROM arrivals WINDOW so_far AS (PARTITION BY id ORDER BY arrived_at, is_fact, cause_id, diff)
)
SELECT CASE WHEN is_fact THEN 'fact' WHEN diff > 0 THEN 'add' ELSE 'retract' END AS cause,
       cause_id, id, sent.name AS name, sent.proctime AS proctime, sent.diff AS diff
FROM seen
QUALIFY is_fact != last_value(if(arrived_at < other_at + INTERVAL 60 SECOND, NULL, is_fact)
                              IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq)
