WITH timed AS (SELECT *, try_strptime(changed_local, '%Y-%m-%d %H:%M:%S') AS reading FROM messages)
SELECT change_id, diff, id, name, arrived_at AS proctime,
       CASE WHEN strftime(reading, '%Y-%m-%d %H:%M:%S') = changed_local
            THEN make_timestamp(epoch_us(timezone('Asia/Shanghai', reading))) END AS changed_at
FROM timed
