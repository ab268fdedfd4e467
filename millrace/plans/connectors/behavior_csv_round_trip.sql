SELECT record_id, name, id, aptime, rowtime FROM behavior
