SELECT dt, tim, count(*) AS n_rows, count(DISTINCT name) AS n_names,
       min(id) AS min_id, max(id) AS max_id
FROM behavior
GROUP BY ALL
