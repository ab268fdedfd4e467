WITH gaps AS (
    SELECT *, arrived_at >= lag(arrived_at) OVER own + INTERVAL 60 SECOND AS restarts,
           row_number() OVER (ORDER BY arrived_at, side, line_id) AS seq
    FROM readings WINDOW own AS (PARTITION BY device, side ORDER BY arrived_at, line_id)
),
lives AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY device, side ORDER BY seq) AS life
    FROM gaps
),
sums AS (
    SELECT *, if(side = 'left', 'right', 'left') AS other_side,
           (sum(ms) OVER (PARTITION BY device, side, life ORDER BY seq))::BIGINT AS own_sum
    FROM lives
)
SELECT a.side, a.line_id, a.device, a.ms, a.own_sum,
       if(a.arrived_at < b.arrived_at + INTERVAL 60 SECOND, b.own_sum, NULL) AS other_sum,
       if(other_sum IS NULL, 'side', 'main') AS route
FROM sums a ASOF LEFT JOIN sums b ON b.device = a.device AND b.side = a.other_side AND b.seq < a.seq
