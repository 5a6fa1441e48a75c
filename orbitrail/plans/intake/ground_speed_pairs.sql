WITH pairs AS (
    SELECT poll_id, satid, info,
        positions[1].satlatitude AS previous_latitude, positions[1].satlongitude AS previous_longitude,
        positions[2].satlatitude AS satlatitude, positions[2].satlongitude AS satlongitude,
        positions[2]."timestamp"::BIGINT - positions[1]."timestamp" AS elapsed_s
    FROM poll_log
    WHERE http_status = 200 AND len(positions) >= 2
)
SELECT poll_id, satid, 6371 * ${central_angle} AS distance_km, elapsed_s,
    CASE WHEN elapsed_s > 0 THEN distance_km / elapsed_s WHEN elapsed_s <= 0 THEN 0 END AS ground_speed_km_s,
    1000 - info.transactionscount::BIGINT AS remaining_credits
FROM pairs
