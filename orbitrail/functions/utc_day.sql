(DATE '1970-01-01' + floor("timestamp" / 86400)::INTEGER)
