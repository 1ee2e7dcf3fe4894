SELECT * EXCLUDE (old_received_at) FROM ($price_moves)
