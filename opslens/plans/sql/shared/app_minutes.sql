-- Metrics per minute and application method.
SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, method,
       count(*) AS call_count, avg(response_ms) AS avg_time,
       count(*) FILTER (is_fail) AS fail_count, count(*) FILTER (is_timeout) AS timeout_count,
       CASE WHEN call_count >= 5000 THEN 'calls' WHEN fail_count >= 100 THEN 'failures'
            WHEN timeout_count >= 200 THEN 'timeouts' END AS alert_reason,
       window_end <= max(max(event_time)) OVER () - INTERVAL 5 SECOND AS is_closed
FROM app_lines
WHERE event_time IS NOT NULL
GROUP BY window_start, method
