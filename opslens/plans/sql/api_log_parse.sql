SELECT record_id, event_time, coalesce(fields['f'], 'f') AS f, w, c, m,
       coalesce(fields['logid'], '') AS logid, coalesce(fields['err_no'], '') AS err_no,
       coalesce(fields['msg'], '') AS msg, hostname, response_ms, is_fail, is_timeout
FROM api_lines
