-- The great-circle angle from (previous_latitude, previous_longitude) to (satlatitude, satlongitude).
(CASE WHEN previous_latitude + previous_longitude + satlatitude + satlongitude IS NOT NULL THEN
    2 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians(satlatitude - previous_latitude) / 2), 2)
        + cos(radians(previous_latitude)) * cos(radians(satlatitude))
        * pow(sin(radians(satlongitude - previous_longitude) / 2), 2)))))
END)
