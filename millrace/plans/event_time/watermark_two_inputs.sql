SELECT side, line_id,
       max(ms) FILTER (side = 'left') OVER so_far - 2000 AS left_ms,
       coalesce(max(ms) FILTER (side = 'right') OVER so_far, 0) - 2000 AS right_ms,
       if(left_ms IS NULL, NULL, least(left_ms, right_ms)) AS watermark_ms
FROM readings
WINDOW so_far AS (ORDER BY arrived_at, side, line_id)
