SELECT id, name, copies FROM current_users
