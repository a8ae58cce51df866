SELECT record_id, t AS alert_time, wcm, coalesce(fields['logid'], '') AS logid,
       fields['err_no'] AS err_no, coalesce(fields['msg'], '') AS msg, hostname
FROM api_lines
WHERE is_fail AND fields['err_no'] = '500'
