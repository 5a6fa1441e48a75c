WITH readings AS (
    SELECT satid, "timestamp", bool_or(eclipsed) AS dark
    FROM position_archive
    WHERE satid IS NOT NULL AND "timestamp" > 0 AND eclipsed IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *,
        CASE WHEN "timestamp" - lag("timestamp") OVER track <= 300 THEN lag(dark) OVER track END AS dark_before,
        CASE WHEN lead("timestamp") OVER track - "timestamp" <= 300 THEN lead(dark) OVER track END AS dark_after
    FROM readings
    WINDOW track AS (PARTITION BY satid ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (dark_before IS NOT TRUE) OVER (PARTITION BY satid ORDER BY "timestamp") AS run
    FROM linked
    WHERE dark
)
SELECT satid, min("timestamp") AS start_ts, max("timestamp") AS end_ts, (end_ts - start_ts)::BIGINT AS duration_s,
    count(*) AS readings, bool_or(dark_before IS FALSE) AS entry_seen, bool_or(dark_after IS FALSE) AS exit_seen
FROM numbered
GROUP BY satid, run
