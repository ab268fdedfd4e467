WITH arrivals AS (
    SELECT id, arrived_at, false AS is_fact, change_id AS cause_id, diff
    FROM messages WHERE id IS NOT NULL
    UNION ALL
    SELECT id, arrived_at, true, line_id, 0 FROM facts
),
seen AS (
    SELECT *, row_number() OVER so_far AS seq,
           count(*) FILTER (is_fact) OVER so_far AS fact_number,
           if(is_fact, max(arrived_at) FILTER (NOT is_fact) OVER so_far,
                       max(arrived_at) FILTER (is_fact) OVER so_far) AS other_at
    FROM arrivals WINDOW so_far AS (PARTITION BY id ORDER BY arrived_at, is_fact, cause_id, diff)
),
decided AS (
    SELECT *, is_fact != last_value(if(arrived_at < other_at + INTERVAL 60 SECOND, NULL, is_fact)
                                    IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq) AS emits
    FROM seen
),
per_fact AS (
    SELECT id, fact_number, arg_min(cause_id, seq) AS line_id, min(arrived_at) AS arrived_at,
           arg_min(emits, seq) AS was_matched, count(*) FILTER (emits AND NOT is_fact) AS n_answers
    FROM decided WHERE fact_number > 0 GROUP BY id, fact_number
)
SELECT line_id, id, n_answers,
       CASE WHEN was_matched THEN 'matched'
            WHEN n_answers > 0 THEN 'answered'
            WHEN lead(arrived_at) OVER (PARTITION BY id ORDER BY fact_number)
                 < arrived_at + INTERVAL 60 SECOND THEN 'replaced'
            ELSE 'lost' END AS outcome
FROM per_fact
