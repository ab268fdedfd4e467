WITH seen AS (
    SELECT side, arrived_at,
           if(side = 'left', max(arrived_at) FILTER (side = 'right') OVER so_far,
                             max(arrived_at) FILTER (side = 'left') OVER so_far) AS other_at
    FROM tokens WINDOW so_far AS (PARTITION BY word ORDER BY arrived_at, side)
)
SELECT side, date_trunc('hour', arrived_at) AS hour_start,
       count(*) FILTER (arrived_at < other_at + INTERVAL 60 SECOND) AS n_matched,
       count(*) FILTER (arrived_at >= other_at + INTERVAL 60 SECOND) AS n_expired,
       count(*) FILTER (other_at IS NULL) AS n_unseen,
       n_matched / count(*) AS match_rate
FROM seen
GROUP BY side, hour_start
