WITH valid AS (
    SELECT 'order_feed' AS feed, record_id AS line_id, true AS is_valid FROM order_lines
    UNION ALL SELECT 'link_lines', line_id, true FROM links
    UNION ALL SELECT 'fact_lines', line_id, true FROM facts
    UNION ALL SELECT side || '_times', line_id, true FROM readings
),
checked AS (
    SELECT feed, line_id, is_valid IS NULL AS invalid,
           row_number() OVER (PARTITION BY feed ORDER BY arrived_at, line_id) AS seq
    FROM split_lines LEFT JOIN valid USING (feed, line_id)
),
feeds AS (
    SELECT unnest(['order_feed', 'link_lines', 'fact_lines', 'left_times', 'right_times']) AS feed
)
SELECT feed, count(line_id) AS n_lines, count(*) FILTER (invalid) AS n_invalid,
       arg_min(line_id, seq) FILTER (invalid) AS first_invalid_id,
       coalesce(min(seq) FILTER (invalid) - 1, count(line_id)) AS n_before_failure
FROM feeds LEFT JOIN checked USING (feed)
GROUP BY feed
