WITH entries AS (
    SELECT record_id, unnest(headers) AS entry, generate_subscripts(headers, 1) AS place
    FROM behavior
),
last_entries AS (
    SELECT record_id, entry.name AS header_name, hex(entry.content) AS header_hex
    FROM entries WHERE entry.name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY record_id, entry.name)
)
SELECT record_id, header_name, header_hex, id, topic_partition::BIGINT AS topic_partition,
       topic_offset, rowtime
FROM behavior LEFT JOIN last_entries USING (record_id)
