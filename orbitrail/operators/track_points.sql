SELECT satid, "timestamp", satlatitude, satlongitude, sataltitude
FROM position_archive
WHERE satid IS NOT NULL AND "timestamp" > 0
    AND abs(satlatitude) <= 90 AND abs(satlongitude) <= 180 AND sataltitude > 0
QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY satlatitude, satlongitude, sataltitude) = 1
