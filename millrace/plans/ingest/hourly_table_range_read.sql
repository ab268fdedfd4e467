SELECT date_trunc('hour', rowtime) AS partition_time, id, tim, count(*) AS n_rows
FROM behavior
WHERE rowtime::DATE = (SELECT max(rowtime)::DATE - 1 FROM behavior)
GROUP BY ALL
