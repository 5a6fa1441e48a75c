SELECT * FROM position_archive
SEMI JOIN (
    SELECT year(moment) AS year, month(moment) AS month, day(moment) AS day, hour(moment) AS hour
    FROM range(TIMESTAMP '2024-12-30 18:00:00', TIMESTAMP '2025-01-02 06:00:00', INTERVAL 1 HOUR) hours(moment)
) USING (year, month, day, hour)
