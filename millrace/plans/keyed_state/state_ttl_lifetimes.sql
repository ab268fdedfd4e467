WITH accesses AS (
    SELECT id, name, arrived_at, row_number() OVER earlier AS seq,
           max(arrived_at) FILTER (name IS NOT NULL) OVER earlier AS written_at,
           (arrived_at < written_at + INTERVAL 60 SECOND) IS TRUE AS live
    FROM behavior WHERE id IS NOT NULL
    WINDOW earlier AS (PARTITION BY id ORDER BY arrived_at, record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lives AS (
    SELECT *, count(*) FILTER (NOT live) OVER (PARTITION BY id ORDER BY seq) AS life
    FROM accesses WHERE live OR name IS NOT NULL
)
SELECT id, min(arrived_at) AS created_at,
       max(arrived_at) FILTER (name IS NOT NULL) + INTERVAL 60 SECOND AS expires_at,
       arg_max(name, seq) AS last_name, count(name) AS n_writes, count(*) - count(name) AS n_reads
FROM lives
GROUP BY id, life
