WITH hourly AS (
    SELECT dt, tim, count(*) AS n_stored,
           max(max(rowtime)) OVER () - INTERVAL 2 SECOND > hour_end AS complete
    FROM behavior GROUP BY dt, tim, hour_end
)
SELECT dt, tim, complete AS registered, complete AS has_marker, n_stored,
       if(complete, n_stored, 0) AS n_visible
FROM hourly
