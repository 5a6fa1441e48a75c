WITH polls AS (SELECT poll_id, satid, floor(epoch(polled_at))::BIGINT AS second FROM poll_log),
located AS (SELECT * FROM served_positions WHERE satlatitude IS NOT NULL AND satlongitude IS NOT NULL)
SELECT poll_id, polls.satid, "timestamp" AS known_ts, second - "timestamp" AS age_s,
    satlatitude, satlongitude, sataltitude
FROM polls ASOF LEFT JOIN located ON polls.satid = located.satid AND second >= "timestamp"
