SELECT satid, "timestamp", count(*) AS row_count,
    count(DISTINCT (satlatitude, satlongitude, sataltitude)) AS versions,
    max(satlatitude) - min(satlatitude) AS latitude_spread,
    max(satlongitude) - min(satlongitude) AS longitude_spread,
    max(sataltitude) - min(sataltitude) AS altitude_spread
FROM position_archive
WHERE satid IS NOT NULL AND "timestamp" > 0 AND satlatitude + satlongitude + sataltitude IS NOT NULL
GROUP BY ALL
HAVING versions >= 2
