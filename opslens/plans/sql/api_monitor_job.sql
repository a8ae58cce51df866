SELECT * EXCLUDE (is_closed) FROM api_minutes WHERE is_closed
