SELECT window_start, wcm, alert_reason, measured, field_name,
       coalesce(fields[field_name], '') AS field_value, count(*) AS line_count
FROM (
    SELECT *, unnest(['hostname', 'f', 'err_no']) AS field_name
    FROM (
        SELECT window_start, api_calls.wcm, alert_reason, fields,
               count(*) OVER (PARTITION BY window_start, api_calls.wcm) AS measured
        FROM api_calls
        JOIN api_minutes ON window_start = minute_start AND api_minutes.wcm = api_calls.wcm
        WHERE CASE alert_reason WHEN 'calls' THEN true WHEN 'failures' THEN is_fail
                                WHEN 'timeouts' THEN is_timeout END
    )
)
GROUP BY ALL
