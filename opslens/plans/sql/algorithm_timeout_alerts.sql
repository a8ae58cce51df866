SELECT record_id, t AS alert_time, fields['algorithms'] AS algorithms,
       coalesce(fields['id'], '') AS item_id, coalesce(fields['err_msg'], '') AS err_msg
FROM app_lines
WHERE fields['algorithms'] IS NOT NULL
