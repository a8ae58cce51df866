SELECT * EXCLUDE (arrived_at), arrived_at AS created_at, arrived_at AS updated_at FROM visits
