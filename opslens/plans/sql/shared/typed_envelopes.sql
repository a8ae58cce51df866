-- Each envelope with its values by name: as text, as integers and as times.
SELECT *
FROM envelopes
LEFT JOIN (
    SELECT record_id,
           map_from_entries(list((field_name, field_value))) AS texts,
           map_from_entries(list((field_name, TRY_CAST(field_value AS BIGINT)))
               FILTER (regexp_full_match(field_value, '[+-]?[0-9]+'))) AS integers,
           map_from_entries(list((field_name, TRY_CAST(field_value AS TIMESTAMP)))
               FILTER (length(field_value) = 19
                       AND TRY_CAST(field_value AS TIMESTAMP)::VARCHAR = field_value)) AS times
    FROM envelope_values
    GROUP BY record_id
) USING (record_id)
