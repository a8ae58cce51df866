SELECT 'api_log' AS log_name, 'error' AS kind, wcm AS subject, event_time AS alert_time,
       1::BIGINT AS measured
FROM api_calls
WHERE is_fail AND fields['err_no'] = '500'
UNION ALL
SELECT 'app_log', 'algorithm', fields['algorithms'], event_time, 1
FROM app_lines
WHERE event_time IS NOT NULL AND fields['algorithms'] IS NOT NULL
UNION ALL
SELECT log_name, alert_reason, wcm, window_start,
       CASE alert_reason WHEN 'calls' THEN call_count WHEN 'failures' THEN fail_count
                         ELSE timeout_count END
FROM (SELECT 'api_log' AS log_name, * FROM api_minutes
      UNION ALL
      SELECT 'app_log', * FROM app_minutes)
WHERE alert_reason IS NOT NULL
