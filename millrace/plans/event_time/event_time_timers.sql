WITH progress AS (
    SELECT arrived_at, max(ms) FILTER (side = 'left') OVER so_far AS left_ms,
           max(ms) FILTER (side = 'right') OVER so_far AS right_ms
    FROM readings WINDOW so_far AS (ORDER BY arrived_at, side, line_id)
),
levels AS (
    SELECT least(left_ms, right_ms) - 2000 AS watermark_ms, min(arrived_at) AS reached_at
    FROM progress WHERE left_ms IS NOT NULL AND right_ms IS NOT NULL GROUP BY ALL
),
timers AS (
    SELECT device, ms + 2000 AS timer_ms, count(*) AS n_lines, min(arrived_at) AS set_at
    FROM readings WHERE side = 'left' GROUP BY ALL
)
SELECT device, timer_ms, n_lines,
       if(reached_at IS NULL, NULL, greatest(set_at, reached_at)) AS fired_at
FROM timers ASOF LEFT JOIN levels ON watermark_ms >= timer_ms
