SELECT record_id, topic, body, reason,
       CASE WHEN reason = 'too_few_values' THEN len(names)::INT END AS key_count,
       CASE WHEN reason = 'too_few_values' THEN len(items)::INT END AS value_count
FROM envelopes
WHERE reason IS NOT NULL
