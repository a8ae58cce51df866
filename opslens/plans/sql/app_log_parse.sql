SELECT record_id, left(line, strpos(line, 't=') - 1) AS log_prefix, event_time, method,
       coalesce(fields['ip'], '') AS ip, coalesce(fields['id'], '') AS item_id,
       coalesce(fields['status'], '') AS status, coalesce(fields['logId'], '') AS log_id,
       response_ms, is_fail, is_timeout
FROM app_lines
