SELECT fix_id, satid, "timestamp", batch_start, speed_km_s FROM (${feed_with_batch_speed})
