WITH counted AS (
    SELECT *, row_number() OVER own AS running_count,
           arrived_at >= lag(arrived_at) OVER own + INTERVAL 60 SECOND AS restarts,
           row_number() OVER (ORDER BY arrived_at, side, line_id, pos) AS seq
    FROM tokens WINDOW own AS (PARTITION BY word, side ORDER BY arrived_at, line_id, pos)
),
lives AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY word, side ORDER BY seq) AS life
    FROM counted
),
sums AS (
    SELECT *, if(side = 'left', 'right', 'left') AS other_side,
           sum(running_count) OVER (PARTITION BY word, side, life ORDER BY seq) AS own_sum
    FROM lives
)
SELECT a.side, a.line_id, a.pos, a.word,
       if(a.arrived_at < b.arrived_at + INTERVAL 60 SECOND, 'main', 'side') AS route,
       if(route = 'main', a.own_sum + b.own_sum, a.running_count)::BIGINT AS amount
FROM sums a ASOF LEFT JOIN sums b ON b.word = a.word AND b.side = a.other_side AND b.seq < a.seq
