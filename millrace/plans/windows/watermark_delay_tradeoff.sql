WITH delays AS (SELECT unnest([0, 1000, 2000, 5000, 60000, 3600000])::BIGINT AS delay_ms),
per_group AS (
    SELECT delay_ms, count(*) AS n, count(*) FILTER (end_ms <= earlier_ms - delay_ms) AS dropped
    FROM order_lines, delays GROUP BY delay_ms, order_id, window_start
)
SELECT delay_ms, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(dropped), 0)::BIGINT AS n_dropped,
       count(*) FILTER (dropped > 0) AS n_groups_hit, count(*) FILTER (dropped = n) AS n_groups_lost
FROM delays LEFT JOIN per_group USING (delay_ms)
GROUP BY delay_ms
