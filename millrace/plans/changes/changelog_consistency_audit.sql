WITH balanced AS (
    SELECT *, sum(diff) OVER pair - diff AS balance
    FROM messages WINDOW pair AS (PARTITION BY id, name ORDER BY arrived_at, change_id, diff)
)
SELECT change_id, 'missing_old_row' AS problem, op
FROM changes WHERE op IN ('u', 'd') AND old_row IS NULL
UNION
SELECT change_id, 'missing_new_row', op FROM changes WHERE op IN ('r', 'c', 'u') AND new_row IS NULL
UNION
SELECT change_id, 'null_id', op FROM balanced WHERE id IS NULL
UNION
SELECT change_id, 'retract_of_absent_row', op FROM balanced WHERE diff < 0 AND balance <= 0
UNION
SELECT change_id, 'add_of_present_row', op FROM balanced WHERE diff > 0 AND balance > 0
