WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, rowtime) AS window_start
    FROM behavior WHERE id IS NOT NULL
)
SELECT id, window_start, record_id, name, rowtime,
       count(*) OVER (PARTITION BY id, window_start) AS n_rows
FROM windowed
QUALIFY row_number() OVER (PARTITION BY id, window_start ORDER BY rowtime DESC, record_id DESC) = 1
