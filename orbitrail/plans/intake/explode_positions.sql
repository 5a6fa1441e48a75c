SELECT * EXCLUDE (arrived_at) FROM (${decoded_positions})
