-- Metrics per minute and API endpoint.
SELECT minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, wcm,
       count(*) AS call_count, avg(response_ms) AS avg_time,
       count(*) FILTER (is_fail) AS fail_count, count(*) FILTER (is_timeout) AS timeout_count,
       CASE WHEN call_count >= 3000 THEN 'calls' WHEN fail_count >= 100 THEN 'failures'
            WHEN timeout_count >= 100 THEN 'timeouts' END AS alert_reason,
       window_end <= max(final_watermark) AS is_closed
FROM api_calls
GROUP BY minute_start, wcm
