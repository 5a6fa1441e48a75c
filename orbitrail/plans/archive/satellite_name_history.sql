WITH names AS (
    SELECT satid, "timestamp", min(upper(trim(satname, ' '))) AS cleaned
    FROM position_archive
    WHERE satid IS NOT NULL AND "timestamp" > 0 AND trim(satname, ' ') <> ''
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY satid ORDER BY "timestamp")
        - row_number() OVER (PARTITION BY satid, cleaned ORDER BY "timestamp") AS run
    FROM names
)
SELECT satid, min("timestamp") AS valid_from,
    lead(min("timestamp")) OVER (PARTITION BY satid ORDER BY min("timestamp")) AS valid_to,
    cleaned AS satname, count(*) AS seconds_seen
FROM numbered
GROUP BY satid, cleaned, run
