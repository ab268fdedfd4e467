WITH states AS (
    SELECT line_id, user_id, order_id,
           CASE WHEN user_id IN (SELECT id FROM current_users) THEN 'present'
                WHEN user_id IN (SELECT id FROM messages) THEN 'removed'
                ELSE 'unknown' END AS user_state,
           if(order_id IN (SELECT order_id FROM order_records), 'present', 'unknown') AS order_state
    FROM links
)
SELECT * FROM states WHERE user_state != 'present' OR order_state != 'present'
