SELECT record_id,
       json_object('ts', ts, 'm', m, 'status', status, 'logId', log_id, 'ip', ip)::VARCHAR
           AS payload,
       ts, m, status, log_id, ip
FROM (SELECT record_id, coalesce(t, '') AS ts, coalesce(fields['method'], '') AS m,
             coalesce(fields['status'], '') AS status, coalesce(fields['logId'], '') AS log_id,
             coalesce(fields['ip'], '') AS ip
      FROM app_lines)
