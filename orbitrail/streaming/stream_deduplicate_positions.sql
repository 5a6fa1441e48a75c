SELECT satid, "timestamp", fix_id, arrived_at, satname, satlatitude, satlongitude, sataltitude, eclipsed
FROM (${on_time_feed})
QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY arrived_at, fix_id) = 1
