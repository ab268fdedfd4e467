WITH sequenced AS (
    SELECT record_id, arrived_at, dt, tim, hour_end,
           row_number() OVER arrival AS seq,
           max(rowtime) OVER arrival - INTERVAL 2 SECOND AS watermark
    FROM behavior WINDOW arrival AS (ORDER BY arrived_at, record_id)
),
hourly AS (
    SELECT dt, tim, hour_end, count(*) AS n_rows, min(seq) AS first_seq FROM sequenced GROUP BY ALL
),
commits AS (
    SELECT h.hour_end, min(s.seq) AS seq
    FROM hourly h JOIN sequenced s ON s.seq >= h.first_seq AND s.watermark > h.hour_end
    GROUP BY ALL
),
covered AS (
    SELECT c.hour_end, c.seq, count(*) AS n_at_commit
    FROM commits c JOIN sequenced s ON s.hour_end = c.hour_end AND s.seq <= c.seq
    GROUP BY ALL
)
SELECT h.dt, h.tim, h.hour_end - INTERVAL 1 HOUR AS partition_time, h.n_rows,
       s.record_id AS commit_record_id, s.arrived_at AS committed_at, c.n_at_commit
FROM hourly h
LEFT JOIN covered c ON c.hour_end = h.hour_end
LEFT JOIN sequenced s ON s.seq = c.seq
