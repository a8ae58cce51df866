-- The last position of each key of each envelope, and the value there.
SELECT record_id, field_name, field_pos::INT AS field_pos, items[field_pos] AS field_value
FROM (SELECT record_id, items, unnest(names) AS field_name,
             generate_subscripts(names, 1) AS field_pos
      FROM envelopes)
QUALIFY field_pos = max(field_pos) OVER (PARTITION BY record_id, field_name)
