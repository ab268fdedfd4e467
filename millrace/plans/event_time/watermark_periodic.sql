WITH ticks AS (
    SELECT make_timestamp((epoch_us(arrived_at) // 200000 + 1) * 200000) AS tick, max(ms) AS newest
    FROM readings WHERE side = 'right' GROUP BY ALL
),
levels AS (SELECT tick, max(newest) OVER (ORDER BY tick) - 2000 AS watermark_ms FROM ticks)
SELECT tick, watermark_ms,
       watermark_ms - lag(watermark_ms, 1, -2000) OVER (ORDER BY tick) AS advance_ms
FROM levels
QUALIFY advance_ms > 0
