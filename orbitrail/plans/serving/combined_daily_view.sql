WITH live AS (
    SELECT satid, ${utc_day} AS day, ${figure_columns}
    FROM served_positions
    WHERE speed_km_s IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (satname), 'batch' AS layer FROM served_daily_stats
UNION ALL
SELECT *, 'live' FROM live ANTI JOIN served_daily_stats s ON s.satid = live.satid AND s.day >= live.day
