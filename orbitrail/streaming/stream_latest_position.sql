SELECT satid, fix_id, "timestamp", satname, satlatitude, satlongitude, sataltitude, eclipsed,
    count(*) OVER (PARTITION BY satid) AS fixes_seen
FROM position_feed
WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL AND satlatitude IS NOT NULL AND satlongitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY satid ORDER BY "timestamp" DESC, arrived_at DESC, fix_id DESC) = 1
