WITH winners AS (
    SELECT * FROM (${daily_stats})
    WHERE satid IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY satid, day ORDER BY total_records DESC, satname NULLS LAST) = 1
)
SELECT * FROM winners
UNION ALL SELECT * FROM served_daily_stats ANTI JOIN winners USING (satid, day)
