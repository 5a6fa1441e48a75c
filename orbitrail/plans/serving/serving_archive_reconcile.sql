WITH keys AS (
    SELECT coalesce(a.satid, s.satid) AS satid, coalesce(a."timestamp", s."timestamp") AS "timestamp",
        bool_or(a.satid IS NOT NULL) AS archived, bool_or(s.satid IS NOT NULL) AS served,
        bool_or((a.satname, a.satlatitude, a.satlongitude, a.sataltitude, a.eclipsed, a.speed_km_s)
            IS NOT DISTINCT FROM
            (s.satname, s.satlatitude, s.satlongitude, s.sataltitude, s.eclipsed, s.speed_km_s)) AS same
    FROM (
        SELECT * FROM position_archive
        WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL AND speed_km_s IS NOT NULL
    ) a
    FULL JOIN served_positions s ON a.satid = s.satid AND a."timestamp" = s."timestamp"
    GROUP BY 1, 2
)
SELECT satid, ${utc_day} AS day,
    count(*) FILTER (NOT served) AS archive_only, count(*) FILTER (NOT archived) AS serving_only,
    count(*) FILTER (archived AND served AND same) AS equal_keys,
    count(*) FILTER (archived AND served AND NOT same) AS differing_keys
FROM keys
GROUP BY ALL
