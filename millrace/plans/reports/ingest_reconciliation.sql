WITH steps AS (
    SELECT *, topic_offset - lag(topic_offset) OVER along AS step
    FROM json_records WINDOW along AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
)
SELECT topic, topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) AS n_records, count(*) FILTER (step > 1) AS n_gaps,
       count(*) - count(object) AS n_skipped, count(object) AS n_decoded,
       count(object) - count(name) AS n_null_text, count(object) - count(id) AS n_null_id
FROM steps
GROUP BY topic, topic_partition
