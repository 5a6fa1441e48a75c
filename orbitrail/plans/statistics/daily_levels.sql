SELECT *, lag(day) OVER in_order AS previous_day, level_km - lag(level_km) OVER in_order AS change_km
FROM (
    SELECT satid, ${utc_day} AS day, list(sataltitude ORDER BY sataltitude)[(count(*) + 1) // 2] AS level_km
    FROM (${track_points})
    GROUP BY 1, 2
)
WINDOW in_order AS (PARTITION BY satid ORDER BY day)
