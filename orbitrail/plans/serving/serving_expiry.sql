WITH served AS (
    SELECT satid, ${utc_day} AS day, "timestamp" < epoch(TIMESTAMP '2025-01-04 12:00') AS expired,
        NOT EXISTS (FROM position_archive a WHERE a.satid = s.satid AND a."timestamp" = s."timestamp") AS unarchived
    FROM served_positions s),
archived AS (
    SELECT satid, ${utc_day} AS day, count(*) AS rows_before
    FROM (SELECT satid, "timestamp" FROM position_archive) GROUP BY ALL)
SELECT satid, day, count(*) FILTER (expired) AS expired_rows, count(*) FILTER (expired AND unarchived) AS rescued_rows,
    count(*) FILTER (NOT expired) AS served_rows, coalesce(any_value(rows_before), 0) + rescued_rows AS archive_rows
FROM served LEFT JOIN archived USING (satid, day) GROUP BY satid, day
