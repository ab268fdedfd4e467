SELECT change_id, diff,
       'users> (' || (diff > 0) || ',(' || coalesce(id::VARCHAR, 'null') || ','
           || coalesce(name, 'null') || '))' AS printed
FROM messages
