SELECT record_id, 'mirror.' || topic AS topic, arrived_at, body FROM event_envelopes
