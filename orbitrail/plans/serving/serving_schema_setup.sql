SELECT *, NULL::BOOLEAN AS eclipsed, NULL::DOUBLE AS speed_km_s FROM legacy_positions
