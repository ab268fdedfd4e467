WITH RECURSIVE instants AS MATERIALIZED (SELECT DISTINCT id, arrived_at FROM facts),
successors AS MATERIALIZED (
    SELECT a.id, a.arrived_at AS opened_at, b.arrived_at AS next_at
    FROM instants a
    ASOF JOIN instants b ON b.id = a.id AND b.arrived_at >= a.arrived_at + INTERVAL 60 SECOND
),
buffers AS (
    SELECT id, min(arrived_at) AS opened_at FROM instants GROUP BY id
    UNION ALL
    SELECT id, next_at FROM buffers JOIN successors USING (id, opened_at)
)
SELECT f.id, b.opened_at, b.opened_at + INTERVAL 60 SECOND AS flushed_at, count(*) AS n_facts,
       first(payload ORDER BY arrived_at, line_id) AS first_payload,
       last(payload ORDER BY arrived_at, line_id) AS last_payload
FROM facts f ASOF JOIN buffers b ON b.id = f.id AND b.opened_at <= f.arrived_at
GROUP BY f.id, b.opened_at
