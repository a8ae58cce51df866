SELECT record_id, protocol_name, field_name, field_pos, field_value
FROM envelopes JOIN envelope_values USING (record_id)
WHERE reason IS NULL
