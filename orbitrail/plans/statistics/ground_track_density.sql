WITH visits AS (
    SELECT CASE WHEN satlatitude = 90 THEN 85 ELSE floor(satlatitude / 5)::INTEGER * 5 END AS cell_lat,
        CASE WHEN satlongitude = 180 THEN -180 ELSE floor(satlongitude / 5)::INTEGER * 5 END AS cell_lon,
        satid, count(*) AS seen
    FROM (${track_points})
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, sum(seen)::BIGINT AS points, count(*) AS satellites,
    first(satid ORDER BY seen DESC, satid) AS top_satid, max(seen) AS top_points,
    sum(seen) / (SELECT sum(seen) FROM visits) AS share
FROM visits
GROUP BY cell_lat, cell_lon
