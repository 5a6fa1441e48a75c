SELECT * FROM position_feed
WHERE satid IS NOT NULL AND epoch_us(arrived_at) <= ("timestamp"::BIGINT + 600) * 1000000
