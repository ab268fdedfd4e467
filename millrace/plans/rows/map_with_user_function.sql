WITH timed AS (SELECT *, try_strptime(aptime, '%Y-%m-%d %H:%M:%S') AS reading FROM behavior)
SELECT record_id, coalesce(id::VARCHAR, record_key) AS row_key,
       CASE WHEN strftime(reading, '%Y-%m-%d %H:%M:%S') = aptime
            THEN make_timestamp(epoch_us(timezone('Asia/Shanghai', reading))) END AS app_time,
       date_diff('second', app_time, rowtime) AS gap_seconds
FROM timed
