WITH winners AS (
    SELECT satid, "timestamp", satname, make_timestamp("timestamp"::BIGINT * 1000000) AS datetime,
        satlatitude, satlongitude, sataltitude, eclipsed, speed_km_s
    FROM position_archive
    WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL AND speed_km_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY speed_km_s, satlatitude NULLS LAST,
        satlongitude NULLS LAST, sataltitude NULLS LAST, eclipsed NULLS LAST, satname NULLS LAST) = 1
)
SELECT *, 'inserted' AS outcome FROM winners ANTI JOIN served_positions USING (satid, "timestamp")
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN served_positions USING (satid, "timestamp")
UNION ALL SELECT *, 'kept' FROM served_positions ANTI JOIN winners USING (satid, "timestamp")
