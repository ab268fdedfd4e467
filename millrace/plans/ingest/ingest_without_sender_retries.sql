SELECT record_id, name, id, dt, tim
FROM behavior
WINDOW copies AS (PARTITION BY topic_partition, rowtime, payload ORDER BY arrived_at, record_id)
QUALIFY (arrived_at < lag(arrived_at) OVER copies + INTERVAL 60 SECOND) IS NOT TRUE
