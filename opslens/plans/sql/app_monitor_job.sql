SELECT * EXCLUDE (is_closed) FROM app_minutes WHERE is_closed
