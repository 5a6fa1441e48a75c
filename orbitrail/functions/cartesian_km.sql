[(6371 + sataltitude) * cos(radians(satlatitude)) * cos(radians(satlongitude)),
 (6371 + sataltitude) * cos(radians(satlatitude)) * sin(radians(satlongitude)),
 (6371 + sataltitude) * sin(radians(satlatitude))]
