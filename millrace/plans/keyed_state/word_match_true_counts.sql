WITH gaps AS (
    SELECT *, arrived_at >= lag(arrived_at) OVER own + INTERVAL 60 SECOND AS restarts,
           row_number() OVER (ORDER BY arrived_at, side, line_id, pos) AS seq
    FROM tokens WINDOW own AS (PARTITION BY word, side ORDER BY arrived_at, line_id, pos)
),
lives AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY word, side ORDER BY seq) AS life
    FROM gaps
),
counts AS (
    SELECT *, if(side = 'left', 'right', 'left') AS other_side,
           row_number() OVER (PARTITION BY word, side, life ORDER BY seq) AS own_count
    FROM lives
)
SELECT a.side, a.line_id, a.pos, a.word, a.own_count,
       if(a.arrived_at < b.arrived_at + INTERVAL 60 SECOND, b.own_count, NULL) AS other_count,
       a.own_count + other_count AS total
FROM counts a ASOF LEFT JOIN counts b ON b.word = a.word AND b.side = a.other_side AND b.seq < a.seq
