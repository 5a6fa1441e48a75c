SELECT satname, satid, satlatitude, satlongitude, sataltitude, "timestamp", eclipsed, speed_km_s, datetime,
    year(datetime)::INTEGER AS year, month(datetime)::INTEGER AS month,
    day(datetime)::INTEGER AS day, hour(datetime)::INTEGER AS hour
FROM (${ingested_positions})
