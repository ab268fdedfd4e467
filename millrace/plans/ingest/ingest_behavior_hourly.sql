SELECT name, id, dt, tim, max(rowtime) OVER () - INTERVAL 2 SECOND > hour_end AS committed
FROM behavior
