SELECT log_name, record_id, line,
       CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT contains(line, 't=') THEN 'no_marker'
            WHEN day_text IS NULL THEN 'missing_time'
            ELSE 'bad_time' END AS reason
FROM (SELECT 'api_log' AS log_name, record_id, api_log.line, day_text, event_time
      FROM api_log LEFT JOIN api_lines USING (record_id)
      UNION ALL
      SELECT 'app_log', record_id, app_log.line, day_text, event_time
      FROM app_log LEFT JOIN app_lines USING (record_id))
WHERE event_time IS NULL
