SELECT dt, tim, count(*) AS n_rows, count(name) AS n_named, count(DISTINCT id) AS n_ids
FROM behavior
GROUP BY ALL
