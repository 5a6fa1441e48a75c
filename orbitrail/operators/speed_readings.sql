SELECT satid, "timestamp", min(speed_km_s) AS speed_km_s
FROM position_archive
WHERE satid IS NOT NULL AND "timestamp" > 0 AND speed_km_s IS NOT NULL
GROUP BY satid, "timestamp"
