-- Every API log entry with its fields interpreted.
SELECT api_log.*,
       fields,
       fields['t'] AS t,
       coalesce(fields['w'], 'w') AS w,
       coalesce(fields['c'], 'c') AS c,
       coalesce(fields['m'], 'm') AS m,
       concat_ws(',', w, c, m) AS wcm,
       coalesce(fields['hostname'], '') AS hostname,
       CASE WHEN length(t) = 19 AND TRY_CAST(t AS TIMESTAMP)::VARCHAR = t
            THEN TRY_CAST(t AS TIMESTAMP) END AS event_time,
       CASE WHEN regexp_matches(t, '[^ \t\r\n]') THEN split_part(t, ' ', 1) END AS day_text,
       regexp_replace(fields['r'], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS r,
       CASE WHEN regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?') THEN r::DOUBLE ELSE 0 END
           AS response_ms,
       coalesce(CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INT) END, 0)
           AS whole_ms,
       CASE WHEN whole_ms BETWEEN 0 AND 999 THEN 'time1'
            WHEN whole_ms BETWEEN 1000 AND 4999 THEN 'time2' ELSE 'time3' END AS bucket,
       coalesce(fields['s'], '0') = '0' AS is_fail,
       response_ms >= 5000 AS is_timeout,
       CASE WHEN fields['s'] = '1' THEN 'success' ELSE 'fail' END AS outcome
FROM api_log
LEFT JOIN (SELECT record_id, map_from_entries(list((name, value))) AS fields
           FROM api_fields GROUP BY record_id) USING (record_id)
WHERE contains(line, 't=')
