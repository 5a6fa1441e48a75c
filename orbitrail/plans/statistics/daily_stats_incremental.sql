SELECT satid, satname, ${utc_day} AS day, ${figure_columns}, count(fix_id) AS new_records
FROM (SELECT * EXCLUDE (day) FROM position_archive UNION ALL BY NAME FROM (${feed_with_batch_speed}))
WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY max(new_records) OVER (PARTITION BY satid, day) > 0
