SELECT name, id, aptime FROM behavior
