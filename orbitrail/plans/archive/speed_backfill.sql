SELECT satid, "timestamp", previous_timestamp, speed_km_s
FROM (${linked_points})
ANTI JOIN (SELECT * FROM position_archive WHERE speed_km_s IS NOT NULL) USING (satid, "timestamp")
WHERE elapsed_s <= 300
