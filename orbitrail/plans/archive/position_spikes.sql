WITH triples AS (
    SELECT satid, "timestamp", sataltitude, lag(point) OVER track AS a, point AS b, lead(point) OVER track AS c
    FROM (${track_points}) point
    WINDOW track AS (PARTITION BY satid ORDER BY "timestamp")
), legs AS (
    SELECT satid, "timestamp", sataltitude, unnest(['in', 'out', 'across']) AS leg,
        unnest([a, b, a]) AS earlier, unnest([b, c, c]) AS later
    FROM triples
    WHERE b."timestamp" - a."timestamp" <= 300 AND c."timestamp" - b."timestamp" <= 300
), speeds AS (
    SELECT satid, "timestamp", leg,
        earlier.satlatitude AS previous_latitude, earlier.satlongitude AS previous_longitude,
        later.satlatitude AS satlatitude, later.satlongitude AS satlongitude,
        (6371 + sataltitude) * ${central_angle} / (later."timestamp" - earlier."timestamp") AS speed
    FROM legs
)
SELECT satid, "timestamp", max(speed) FILTER (leg = 'in') AS speed_in, max(speed) FILTER (leg = 'out') AS speed_out,
    max(speed) FILTER (leg = 'across') AS speed_across
FROM speeds
GROUP BY ALL
HAVING speed_in > 11.2 AND speed_out > 11.2 AND speed_across <= 11.2
