-- Every application log entry with its fields interpreted.
SELECT app_log.*,
       fields,
       fields['t'] AS t,
       coalesce(fields['method'], 'method') AS method,
       CASE WHEN length(t) = 19 AND TRY_CAST(t AS TIMESTAMP)::VARCHAR = t
            THEN TRY_CAST(t AS TIMESTAMP) END AS event_time,
       CASE WHEN regexp_matches(t, '[^ \t\r\n]') THEN split_part(t, ' ', 1) END AS day_text,
       regexp_replace(fields['r'], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS r,
       CASE WHEN regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?') THEN r::DOUBLE ELSE 0 END
           AS response_ms,
       coalesce(CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INT) END, 0)
           AS whole_ms,
       coalesce(fields['s'], '0') = '0' AS is_fail,
       response_ms >= 5000 AS is_timeout
FROM app_log
LEFT JOIN (SELECT record_id, map_from_entries(list((name, value))) AS fields
           FROM app_fields GROUP BY record_id) USING (record_id)
WHERE contains(line, 't=')
