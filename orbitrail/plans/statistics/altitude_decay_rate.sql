SELECT satid, count(*)::INTEGER AS days_seen, last(level_km ORDER BY day) AS last_level_km,
    regr_slope(level_km, day - DATE '2025-01-01') AS trend_km_per_day,
    list_sort(list(change_km / (day - previous_day)), 'ASC', 'NULLS LAST')[count(*) // 2] AS typical_km_per_day
FROM (${daily_levels})
GROUP BY satid
HAVING count(*) >= 3
